"""Load strategies as pure functions from (target, batch) to the new target.

Writing is a separate step (see ``vidstar.sources.tables``). Each strategy
is set-based: a batch is merged with one shuffle on the key, never row by
row, and applying the same batch twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidstar.functions import close_date
from vidstar.operators.staging import latest_per_key


class BatchRejected(ValueError):
    """A batch failed a load-time check and was not applied."""


def load_append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append every batch row; repeats and edited versions are all kept."""
    return target.unionByName(batch)


def existing_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct batch keys that are already in the target (one semi join)."""
    keys = list(keys)
    return batch.select(*keys).dropDuplicates().join(
        target.select(*keys).dropDuplicates(), keys, "left_semi")


def repeated_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch keys that are NULL, repeat inside the batch or exist in the target."""
    keys = list(keys)
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    inside = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    bad_inside = inside.where((F.col("occurrences") > 1) | null_key)
    existing = existing_keys(target, batch, keys).withColumn(
        "occurrences", F.lit(1).cast("bigint"))
    return bad_inside.unionByName(existing)


def load_append_checked(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                        key_check: bool = False) -> DataFrame:
    """Append, optionally rejecting the whole batch when a key already exists.

    With ``key_check`` the batch's keys are tested against the target first
    (one semi join, a one-row answer on the driver); a batch holding a key
    the target already has leaves the target as it was. For the full
    primary-key test (also NULL and repeated keys inside the batch) use
    :func:`reject_if_repeated`.
    """
    if key_check and existing_keys(target, batch, keys).limit(1).count() > 0:
        return target
    return load_append(target, batch)


def reject_if_repeated(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`BatchRejected` when the batch breaks the key."""
    if repeated_keys(target, batch, keys).limit(1).count() > 0:
        raise BatchRejected(f"batch repeats or reuses key {list(keys)}")


FROM_BATCH = "_from_batch"


def load_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                order: Sequence[Column], batch_wins: bool = True) -> DataFrame:
    """SCD1 merge: matched keys take all batch values, new keys are added.

    Within the batch the first row per key under ``order`` (last-first)
    wins. Target keys absent from the batch keep their row. NULL batch
    values replace old ones. Target and batch are tagged and reduced in one
    shuffle on the key.

    With ``batch_wins`` (the default) any batch row outranks the target.
    Otherwise ``order`` ranks target and batch rows together (columns the
    target lacks, such as ``file_modified``, are NULL there) and a batch row
    wins only ties; an incremental load uses this so that a late file of an
    older day cannot replace a newer day's values.
    """
    cols = target.columns
    tagged = target.select(*cols, F.lit(0).alias(FROM_BATCH)).unionByName(
        batch.withColumn(FROM_BATCH, F.lit(1)), allowMissingColumns=True
    )
    rank = ([F.col(FROM_BATCH).desc(), *order] if batch_wins
            else [*order, F.col(FROM_BATCH).desc()])
    return latest_per_key(tagged, keys, rank).select(*cols)


def load_snapshot(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[Column], date_col: str = "export_date",
                  batch_wins: bool = True) -> DataFrame:
    """Daily snapshot merge on key plus export date.

    Only the batch's days change: batch rows replace matching rows and add
    new ones; the target's rows of other days, and of the batch's days with
    keys the batch lacks, stay.
    """
    return load_upsert(target, batch, [*keys, date_col], order, batch_wins)


def _tracked_differs(tracked: Sequence[str], prev_prefix: str) -> Column:
    diffs = [~F.col(c).eqNullSafe(F.col(f"{prev_prefix}{c}")) for c in tracked]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def scd2_versions(rows: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                  as_of: str, order: Sequence[str] = ()) -> DataFrame:
    """Type-2 versions from rows seen at ``as_of`` dates, all at once.

    Per key, rows are read in ``(as_of, *order, *tracked)`` order; a row opens a new
    version when its tracked values differ (NULL-safe, exactly) from the
    row before. A version ends the day before the next one starts, but not
    before its own start; the last version is open and active. Equal to
    loading the days one by one with :func:`load_scd2`.
    """
    keys, tracked = list(keys), list(tracked)
    # Rows tied on every ordering column are taken in order of their values,
    # so the result is the same however the rows arrive.
    w = Window.partitionBy(*keys).orderBy(
        F.col(as_of).asc(), *[F.col(c).asc_nulls_first() for c in order],
        *[F.col(c).asc_nulls_first() for c in tracked])
    prev = [F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked]
    marked = rows.select(*keys, *tracked, as_of, *prev,
                         F.row_number().over(w).alias("_rn"))
    starts = marked.where((F.col("_rn") == 1) | _tracked_differs(tracked, "_prev_"))
    wv = Window.partitionBy(*keys).orderBy(F.col("_rn").asc())
    nxt = F.lead(as_of).over(wv)
    return starts.select(
        *keys,
        *tracked,
        F.col(as_of).cast("date").alias("start_date"),
        F.when(nxt.isNotNull(), close_date(nxt, F.col(as_of))).cast("date").alias("end_date"),
        nxt.isNull().alias("is_active"),
    )


def load_scd2(target: DataFrame, batch: DataFrame, keys: Sequence[str],
              tracked: Sequence[str], as_of: Column,
              order: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Apply one dated batch to a type-2 table; returns (table, skipped rows).

    Only the active version of a key is compared and closed; closed history
    stays untouched. A batch row equal to the active version changes
    nothing, so replaying a batch is harmless. Rows dated before the active
    version's start are returned as skipped (and not applied). Keys absent
    from the batch stay active. ``order`` names batch columns that order
    several rows of one key within the batch.
    """
    keys, tracked, order = list(keys), list(tracked), list(order)
    active = target.where("is_active")
    closed = target.where(~F.col("is_active"))
    # Copies of a row carry no new information; collapsing them first keeps
    # a key with many repeated rows from crowding one window task.
    b = batch.select(*keys, *tracked, as_of.cast("date").alias("_as_of"), *order).distinct()
    starts = active.select(*keys, F.col("start_date").alias("_active_start"))
    b = b.join(starts, keys, "left")
    late = b.where(F.col("_as_of") < F.col("_active_start"))
    fresh = b.where(F.col("_active_start").isNull() | (F.col("_as_of") >= F.col("_active_start")))
    # The active version enters each key's run as its first row, so batch
    # rows are compared with it and it is closed when they differ.
    history = active.select(*keys, *tracked, F.col("start_date").alias("_as_of"),
                            F.lit(0).alias("_rank"))
    incoming = fresh.select(*keys, *tracked, "_as_of", F.lit(1).alias("_rank"), *order)
    merged = history.unionByName(incoming, allowMissingColumns=True)
    versions = scd2_versions(merged, keys, tracked, "_as_of", ["_rank", *order])
    return (
        closed.select(*versions.columns).unionByName(versions),
        late.select(*keys, *tracked, F.col("_as_of").alias("as_of"),
                    F.col("_active_start").alias("active_start")),
    )
