"""Work on groups of rows that share a key, whatever the size of the groups.

``map_groups`` streams each task's rows in key order and hands complete groups
to a function on NumPy arrays, many small groups at once.  ``split_groups``
comes before it where a function compares all rows of a group with each other:
it deals the rows of a large group into chunks and gives every pair of chunks a
key of its own, so that no task holds more than two chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 8_000
BROADCAST_KEYS = 100_000  # about 2 MB


def split_groups(rows: DataFrame, key: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``rows`` with the columns ``key`` (replaced), ``chunk`` and ``own``.

    Every two rows of one group meet under exactly one key where their chunks
    differ or ``own`` is true.  Rows that are equal in all columns may count as
    one.  The rows are read twice, so pass a cheap or stored plan.
    """
    large = rows.groupBy(key).count().where(F.col("count") > chunk_rows)
    large = large.select(key, F.ceil(F.col("count") / chunk_rows).cast("int").alias("chunks"))
    known = large.count()
    if known == 0:
        return rows.withColumns({"chunk": F.lit(0), "own": F.lit(True)})
    joined = rows.join(F.broadcast(large) if known <= BROADCAST_KEYS else large, key, "left")
    dealt = joined.withColumn("chunks", F.coalesce("chunks", F.lit(1))).withColumn("chunk", F.pmod(F.xxhash64(*rows.columns), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    tile = F.xxhash64(key, F.least("chunk", "other"), F.greatest("chunk", "other"))
    return dealt.select(
        F.when(F.col("chunks") == 1, F.col(key)).otherwise(tile).alias(key),
        *[c for c in rows.columns if c != key],
        "chunk",
        (F.col("chunk") == F.col("other")).alias("own"),
    )


def map_groups(rows: DataFrame, key: str, function: Callable[[pa.Table, np.ndarray], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function(table, starts)`` to complete groups of a ``bigint`` key.

    ``table`` holds one or more whole groups in key order and ``starts`` the row
    at which each begins, with the number of rows as the last item.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            if held and keys[-1] == last:
                held.append(batch)  # still inside the group that the last batch ended with
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            held.append(batch.slice(0, cut))
            yield from finish(held)
            held, last = [batch.slice(cut)], keys[-1]
        yield from finish(held)

    def finish(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if held else None
        if table is None or not table.num_rows:
            return
        keys = table.column(key).to_numpy()
        starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        out = function(table, starts)
        if out is not None and out.num_rows:
            yield out

    return rows.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(stream, schema)
