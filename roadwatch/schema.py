"""Column names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a position report, in file order.
REPORT_FIELDS = ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

# A vehicle is tracked per highway and direction: every detector keys on these.
VEHICLE_KEY = ("vid", "xway", "dir")

REPORT_SCHEMA = T.StructType(
    [T.StructField(name, T.IntegerType(), True) for name in REPORT_FIELDS]
)

# Typed reports as delivered: the eight fields plus the delivery sequence
# number (unique, ascending in delivery order) and the delivery batch.
DELIVERED_REPORT_SCHEMA = T.StructType(
    list(REPORT_SCHEMA.fields)
    + [
        T.StructField("arrival", T.LongType(), True),
        T.StructField("batch", T.IntegerType(), True),
    ]
)

REPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

REPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
    ]
)

# Output columns, in file order.  Note that speed fines and accidents put
# seg before dir, the reverse of the input.
SPEED_FINE_COLUMNS = ("time", "vid", "xway", "seg", "dir", "spd")
AVERAGE_SPEED_FINE_COLUMNS = ("time1", "time2", "vid", "xway", "dir", "avg_spd")
ACCIDENT_COLUMNS = ("time1", "time2", "vid", "xway", "seg", "dir", "pos")

# Result file names.
SPEED_FINES_FILE = "speedfines.csv"
AVERAGE_SPEED_FINES_FILE = "avgspeedfines.csv"
ACCIDENTS_FILE = "accidents.csv"

# Rejection reasons of line ingest.
REASON_FIELD_COUNT = "field_count"
REASON_NUMBER = "number"
