"""Small builders for test inputs."""

from collections import Counter

from roadwatch.schema import DELIVERED_REPORT_SCHEMA, REPORT_FIELDS


def reports_df(spark, rows, with_arrival=True):
    """Typed reports from tuples of the eight fields; arrival follows list order."""
    data = []
    for i, r in enumerate(rows):
        data.append(tuple(r) + ((i, 0) if with_arrival else (None, None)))
    return spark.createDataFrame(data, DELIVERED_REPORT_SCHEMA)


def zone_row(vid, dir_, time, seg, spd, xway=0, lane=1):
    """A report in the style of the zone examples: pos = seg * 5280 + time."""
    return (time, vid, spd, xway, lane, dir_, seg, seg * 5280 + time)


def stop_row(vid, time, pos, spd=0, xway=0, lane=1, dir_=0, seg=0):
    return (time, vid, spd, xway, lane, dir_, seg, pos)


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def rows_of(text):
    """Parse comma lines into int tuples."""
    out = []
    for line in text.strip().splitlines():
        line = line.strip()
        if line:
            out.append(tuple(float(v) if "." in v else int(v) for v in line.split(",")))
    return Counter(out)


FIELDS = REPORT_FIELDS
