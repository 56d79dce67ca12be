"""roadwatch: highway telematics analytics on Spark.

Vehicles on a set of expressways send a position report about every 30
seconds.  roadwatch turns those reports, delivered as raw CSV lines or as a
typed table, into three results:

* speed fines for every report above the speed limit,
* average-speed fines for complete passes through a control zone,
* accident alerts for vehicles that keep reporting the same position,

plus the ingest, audit and reporting jobs a team needs around them.  Every
job is a DataFrame plan (batch) or a Structured Streaming query (streams).

Layout:

* ``roadwatch.schema``      column names, schemas and the vehicle key
* ``roadwatch.session``     session defaults and the shared work folder
* ``roadwatch.functions``   column expressions (line validation, CSV text)
* ``roadwatch.sources``     readers, line ingest, arrival order, CSV sink
* ``roadwatch.operators``   detectors, sessions, runs, keyed sequences,
                            audits and reports
* ``roadwatch.plans``       whole jobs, and one entry per named query
* ``roadwatch.streaming``   replay of history as landed files and the
                            streaming detectors and jobs
"""

__version__ = "0.1.0"
