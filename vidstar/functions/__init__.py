"""Column expressions used across the library.

Every function takes and returns ``pyspark.sql.Column`` objects built from
Spark's own functions, so they stay inside whole-stage code generation and
never call back into Python per row.
"""

from vidstar.functions.calendar import (
    DURATION_GROUPS,
    calendar_attributes,
    close_date,
    duration_group,
    duration_group_order,
    month_name,
    partition_stamp,
    quarter_label,
    quarter_no,
    safe_divide,
    week_of_month,
)
from vidstar.functions.text import (
    ISO_DURATION_PATTERN,
    LANDING_DATE_PATTERN,
    change_hash,
    duration_seconds,
    export_date_from_path,
    parse_utc_timestamp,
    row_hash,
    to_count,
    to_day,
    yyyymmdd_to_date,
)

__all__ = [
    "DURATION_GROUPS",
    "ISO_DURATION_PATTERN",
    "LANDING_DATE_PATTERN",
    "calendar_attributes",
    "change_hash",
    "close_date",
    "duration_group",
    "duration_group_order",
    "duration_seconds",
    "export_date_from_path",
    "month_name",
    "parse_utc_timestamp",
    "partition_stamp",
    "quarter_label",
    "quarter_no",
    "row_hash",
    "safe_divide",
    "to_count",
    "to_day",
    "week_of_month",
    "yyyymmdd_to_date",
]
