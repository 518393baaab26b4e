"""Reusable column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in miles used for great-circle distances.
EARTH_RADIUS_MILES = 3958.7613

# Date layouts accepted for game dates, tried in this order: ISO, then US style.
GAME_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_team(c: str | Column) -> Column:
    """Trimmed upper-case team code; white space includes tabs; NULL stays NULL."""
    return F.upper(F.regexp_replace(_c(c), r"^\s+|\s+$", ""))


def clean_double(c: str | Column) -> Column:
    """A double with NaN turned into NULL."""
    col = _c(c).cast("double")
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def game_date_from_text(c: str | Column) -> Column:
    """Parse a game date: ISO first, then MM/dd/yyyy; anything else is NULL."""
    text = F.trim(_c(c))
    parsed = [F.try_to_date(text, fmt) for fmt in GAME_DATE_FORMATS]
    return F.coalesce(*parsed)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0.0 when the denominator is zero or NULL."""
    return F.coalesce(F.try_divide(_c(num).cast("double"), _c(den).cast("double")), F.lit(0.0))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles; NULL when any coordinate is NULL.

    The asin argument is clamped with ``when`` rather than ``least`` so that a
    NULL input stays NULL instead of becoming the clamp value.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(clamped)


def mean_of_array(arr: Column) -> Column:
    """Mean of a numeric array, skipping NULLs as ``avg`` does; NULL when it holds no value."""
    values = F.array_compact(arr)
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(values) > 0, total / F.size(values))


def mean_of_field(array_column: str, field: str) -> Column:
    """Mean of one field over an array-of-structs column, skipping NULLs as ``avg`` does; NULL when none.

    Written as one SQL expression so that building it costs a single call
    into the JVM however many such columns a query needs.
    """
    values = f"array_compact(transform(`{array_column}`, x -> CAST(x.`{field}` AS DOUBLE)))"
    return F.expr(
        f"CASE WHEN size({values}) > 0 THEN aggregate({values}, CAST(0 AS DOUBLE), (acc, v) -> acc + v) / size({values}) END"
    )
