"""Command-line entry: the three-result job from an input folder to an output folder.

    roadwatch INPUT OUTPUT [options]                 (after pip install)
    python -m roadwatch.plans.cli INPUT OUTPUT [options]
    spark-submit --py-files roadwatch.zip roadwatch/plans/cli.py INPUT OUTPUT [options]

INPUT is a folder of delivered CSV files (``time,vid,spd,xway,lane,dir,seg,pos``
per line, no header), or with ``--typed`` a Parquet dataset of typed
reports.  OUTPUT receives ``speedfines.csv``, ``avgspeedfines.csv`` and
``accidents.csv``, replacing earlier ones.

Options:

* ``--strict``: fail on the first malformed line instead of quarantining it;
* ``--arrival-order``: accident windows follow line arrival order;
* ``--work DIR``: folder for the typed and quarantine tables (default: a new
  folder under the session's ``spark.checkpoint.dir``);
* ``--stream``: keep running on INPUT as a landing folder, appending to the
  three result folders as files land (stop with Ctrl-C).  Accident windows
  then always follow arrival order;
* ``--lateness TIME``: with ``--stream``, how long after the newest report a
  late one still counts in the average-speed control (default: 3 hours).

Options that exclude each other are rejected: ``--typed`` takes neither
``--strict`` nor ``--arrival-order``, and ``--stream`` neither ``--strict``
nor ``--typed``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from roadwatch.plans import jobs
from roadwatch.session import RECOMMENDED_CONF, work_folder
from roadwatch.sources.delivered import delivered_files, read_delivered_lines


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("roadwatch")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Speed fines, average-speed fines and accident alerts.")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--typed", action="store_true", help="INPUT is a Parquet dataset of typed reports")
    parser.add_argument("--strict", action="store_true", help="fail on the first malformed line")
    parser.add_argument("--arrival-order", action="store_true", help="accident windows in arrival order")
    parser.add_argument("--work", help="folder for the typed and quarantine tables")
    parser.add_argument("--stream", action="store_true", help="run continuously on a landing folder")
    parser.add_argument("--lateness", help="with --stream: how late a report may arrive, such as '90 minutes'")
    args = parser.parse_args(argv)
    for option, others in (("typed", ("strict", "arrival_order")), ("stream", ("strict", "typed"))):
        for other in others:
            if getattr(args, option) and getattr(args, other):
                parser.error(f"--{option} and --{other.replace('_', '-')} cannot be combined")
    if args.lateness and not args.stream:
        parser.error("--lateness needs --stream")

    spark = _session()
    work = args.work or work_folder(spark, "job")
    if args.stream:
        from roadwatch.streaming.job import LineStreamJob
        from roadwatch.streaming.running import Running
        from roadwatch.streaming.text_lines import TextLineStream

        text = TextLineStream(spark, args.input, os.path.join(work, "delivered"),
                              os.path.join(work, "checkpoints", "text"))
        job = LineStreamJob(spark, text.lines_dir, args.output, os.path.join(work, "checkpoints"),
                            os.path.join(work, "quarantine"), args.lateness or "3 hours")
        Running(text.start().queries + job.start().queries).await_end()
        return
    if args.typed:
        jobs.run_on_reports(spark.read.parquet(args.input), args.output)
        return
    lines = read_delivered_lines(spark, args.input)
    jobs.run_on_lines(
        lines.drop("path", "modified_at"),
        args.output,
        work,
        files=delivered_files(lines),
        strict=args.strict,
        accident_order="arrival" if args.arrival_order else "event",
    )


if __name__ == "__main__":
    main()
