"""A handle on the queries of one streaming job."""

from __future__ import annotations


class Running:
    """A set of running queries, driven step by step."""

    def __init__(self, queries: list):
        self.queries = queries

    def process_available(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def await_end(self) -> None:
        """Wait until the queries end.  If one fails, stop the others and raise its error."""
        try:
            while any(q.isActive for q in self.queries):
                for q in self.queries:
                    q.awaitTermination(1)
            for q in self.queries:
                q.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()
