"""Column expressions that render result rows as CSV text.

Integers print in plain decimal.  Doubles print as the shortest decimal that
reads back as the same double, with at least one digit after the point and
no exponent (``70.0``, ``64.14285714285714``), which is what Java's
``Double.toString`` gives inside its plain range; outside it the exponent
form is expanded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_text(col: Column) -> Column:
    return col.cast("string")


def double_text(col: Column) -> Column:
    """Shortest round-trip text of a double, never in exponent form."""
    text = col.cast("string")
    # Expand '1.2345678E7' style text through an exact decimal, then trim the
    # padding zeros the decimal adds and keep one digit after the point.
    plain = F.regexp_replace(
        text.cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?)0+\z", "$1"
    )
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(
        F.when(plain.contains("."), plain).otherwise(F.concat(plain, F.lit(".0")))
    )
    return F.when(text.contains("E"), plain).otherwise(text)


def csv_line(*cols: Column) -> Column:
    """Comma-joined text of already rendered columns, no quoting."""
    return F.concat_ws(",", *cols)
