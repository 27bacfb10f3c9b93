"""Parsing of the text values the video API and the landing layout produce.

Counters arrive as text, times as ISO-8601 text, durations as ISO-8601
periods and export dates only inside file paths. Each parser here returns
NULL for input it cannot read instead of failing the job, because a single
bad value in a crawl must not stop a daily load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ISO-8601 duration as the API sends it (weeks, days, hours, minutes and
# seconds with an optional fraction that is dropped). Months and years are
# not durations of a video and do not match.
ISO_DURATION_PATTERN = (
    r"^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z"
)
# Seconds per week, day, hour, minute and second, in the pattern's group order.
DURATION_WEIGHTS = (604800, 86400, 3600, 60, 1)

# A landing file: <entity>/year=YYYY/month=MM/[day=DD/]<name>YYYYMMDD.parquet.
# The export date is the eight digits just before ".parquet".
LANDING_DATE_PATTERN = (
    r"(?:^|/)year=[^/]*/month=[^/]*/(?:day=[^/]*/)?[^/]*([0-9]{8})\.parquet\z"
)

# API time text: 2024-11-03T08:15:00Z, UTC, whole seconds.
UTC_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
UTC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

# ISO time text with optional fraction of a second and optional Z.
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z?\z"
)
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_count(c: ColumnOrName) -> Column:
    """API counter text to a 64-bit integer; NULL unless only digits that fit."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint")).cast("bigint")


def parse_utc_timestamp(c: ColumnOrName) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text to the instant it names, else NULL.

    The offset letter is parsed, so the result does not depend on the
    session time zone.
    """
    c = _col(c)
    return F.when(
        c.rlike(UTC_TIME_PATTERN), F.try_to_timestamp(c, F.lit(UTC_TIME_FORMAT))
    ).cast("timestamp")


def yyyymmdd_to_date(c: ColumnOrName) -> Column:
    """Eight-digit ``yyyyMMdd`` text to a date; anything else gives NULL."""
    c = _col(c)
    return F.when(
        c.rlike(COMPACT_DATE_PATTERN),
        F.to_date(F.try_to_timestamp(c, F.lit("yyyyMMdd"))),
    ).cast("date")


def to_day(c: ColumnOrName) -> Column:
    """ISO time text or compact ``yyyyMMdd`` text to a calendar date.

    An ISO text names a UTC time, so its calendar date is its date part once
    the whole text is a valid time. Unreadable text, such as ``N/A``, is NULL.
    """
    c = _col(c)
    valid_iso = F.try_to_timestamp(
        F.substring(c, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")
    ).isNotNull()
    return (
        F.when(
            c.rlike(ISO_TIME_PATTERN) & valid_iso,
            F.to_date(F.try_to_timestamp(F.substring(c, 1, 10), F.lit("yyyy-MM-dd"))),
        )
        .when(c.rlike(COMPACT_DATE_PATTERN), yyyymmdd_to_date(c))
        .cast("date")
    )


def duration_seconds(c: ColumnOrName) -> Column:
    """ISO-8601 duration text to whole seconds; NULL when it does not match.

    The text must match ``ISO_DURATION_PATTERN`` and hold at least one digit;
    fractions of a second are dropped. A part too large for 64 bits gives NULL.
    """
    c = _col(c)
    total = F.lit(0).cast("bigint")
    for group, weight in enumerate(DURATION_WEIGHTS, start=1):
        part = F.regexp_extract(c, ISO_DURATION_PATTERN, group)
        value = F.when(part == "", F.lit(0).cast("bigint")).otherwise(
            part.try_cast("bigint")
        )
        total = F.try_add(total, F.try_multiply(value, F.lit(weight).cast("bigint")))
    return F.when(
        c.rlike(ISO_DURATION_PATTERN) & c.rlike(r"[0-9]"), total
    ).cast("bigint")


def export_date_from_path(c: ColumnOrName) -> Column:
    """The ``yyyyMMdd`` export date of a landing path, or NULL when undated."""
    return F.nullif(F.regexp_extract(_col(c), LANDING_DATE_PATTERN, 1), F.lit(""))


def row_hash(*cols: ColumnOrName) -> Column:
    """Stored row hash: hex SHA-256 of the values as text, in order, unseparated.

    NULL is written as ``None``. Without a separator ``('ab', 'c')`` and
    ``('a', 'bc')`` hash alike; that is the stored format, so keep it for
    ``row_hash`` columns and use :func:`change_hash` to detect changes.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("None")) for c in cols]
    return F.sha2(F.concat(*parts), 256)


def change_hash(*cols: ColumnOrName) -> Column:
    """Unambiguous hash of values, for change detection between versions."""
    return F.sha2(F.to_json(F.array(*[_col(c).cast("string") for c in cols])), 256)
