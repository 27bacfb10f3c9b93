"""Date attributes, duration buckets and small arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Dashboard duration buckets: inclusive upper bound in seconds and label.
# The fourth label has a space after the dash; the last bucket has no bound.
DURATION_GROUPS = (
    (300, "1. <=5m"),
    (900, "2. 5m-15m"),
    (1800, "3. 15m-30m"),
    (3600, "4. 30m- 60m"),
    (None, "5. >60m"),
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_group(seconds: ColumnOrName) -> Column:
    """Bucket a duration in seconds; an unknown duration counts as 0."""
    s = F.coalesce(_col(seconds), F.lit(0))
    expr = None
    for bound, label in DURATION_GROUPS:
        if bound is None:
            return expr.otherwise(F.lit(label))
        cond = s <= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def duration_group_order(label: ColumnOrName) -> Column:
    """Sort key of a duration group: its leading digit."""
    return F.substring(_col(label), 1, 1).cast("int")


def week_of_month(d: ColumnOrName) -> Column:
    """Week of the month, 1-5: days 1-7 are week 1 (not an ISO week)."""
    return F.ceil(F.dayofmonth(_col(d)) / F.lit(7.0)).cast("int")


def month_name(d: ColumnOrName) -> Column:
    """English month name with a capital, such as ``January``."""
    return F.date_format(_col(d), "MMMM")


def quarter_no(month_no: ColumnOrName) -> Column:
    """Quarter number from a month number: floor((month + 2) / 3)."""
    return F.floor((_col(month_no) + F.lit(2)) / F.lit(3)).cast("int")


def quarter_label(q: ColumnOrName) -> Column:
    """Quarter label as shown on the dashboard, such as ``Qtr 1``."""
    return F.concat(F.lit("Qtr "), _col(q).cast("string"))


def calendar_attributes(d: ColumnOrName) -> list[Column]:
    """Year, month number and name, quarter number and label, day of month."""
    d = _col(d)
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month_no"),
        month_name(d).alias("month_name"),
        quarter_no(F.month(d)).alias("quarter_no"),
        quarter_label(quarter_no(F.month(d))).alias("quarter"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]


def safe_divide(a: ColumnOrName, b: ColumnOrName, fallback: float = 0.0) -> Column:
    """``a / b`` as a double, or ``fallback`` when ``b`` is 0."""
    a, b = _col(a), _col(b)
    return F.when(b == 0, F.lit(fallback)).otherwise(a.cast("double") / b.cast("double"))


def close_date(as_of: ColumnOrName, start_date: ColumnOrName) -> Column:
    """End date of a replaced version: the day before the load, not before its start."""
    return F.greatest(F.date_sub(_col(as_of), 1), _col(start_date))


def partition_stamp(run_date: ColumnOrName) -> list[Column]:
    """Zero-padded ``year``, ``month`` and ``day`` texts of a run date."""
    d = _col(run_date)
    return [
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
    ]


def utc_day(time: ColumnOrName) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(time)) / 86_400_000_000).cast("int"))
