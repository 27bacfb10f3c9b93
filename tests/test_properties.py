"""Properties of the loads and measures on generated small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidstar.operators import loads, measures
from vidstar.operators.staging import latest_per_key

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Generated rows: (key, day 1-5, file order 0-2, value or NULL).
ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 5), st.integers(0, 2),
              st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
    min_size=1, max_size=25,
)
SCHEMA = "k string, export_date string, seq int, v string"


def _order():
    return [F.col("export_date").desc(), F.col("seq").desc()]


def _frame(spark, rows):
    return spark.createDataFrame([(k, f"2024090{d}", s, v) for k, d, s, v in rows], SCHEMA)


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@SETTINGS
@given(rows=ROWS)
def test_upsert_day_by_day_equals_all_at_once(spark, rows):
    df = _frame(spark, rows)
    once = latest_per_key(df, ["k"], _order())
    table = df.limit(0)
    for day in sorted({d for _, d, _, _ in rows}):
        batch = df.where(F.col("export_date") == f"2024090{day}")
        table = loads.load_upsert(table, batch, ["k"], _order(), batch_wins=False)
        table = spark.createDataFrame(table.collect(), table.schema)
    got = sorted((r.k, r.export_date, r.v) for r in table.collect())
    want = sorted((r.k, r.export_date, r.v) for r in once.collect())
    assert got == want
    again = loads.load_upsert(table, df, ["k"], _order(), batch_wins=False)
    assert sorted(again.collect(), key=_key) == sorted(table.collect(), key=_key)


@SETTINGS
@given(rows=ROWS)
def test_snapshot_is_idempotent_and_keeps_one_row_per_key_and_day(spark, rows):
    df = _frame(spark, rows)
    empty = df.limit(0)
    once = loads.load_snapshot(empty, df, ["k"], _order())
    twice = loads.load_snapshot(once, df, ["k"], _order())
    assert sorted(once.collect(), key=_key) == sorted(twice.collect(), key=_key)
    assert once.groupBy("k", "export_date").count().where("count > 1").count() == 0


@SETTINGS
@given(rows=ROWS)
def test_scd2_one_active_row_and_incremental_equals_bulk(spark, rows):
    df = _frame(spark, rows).withColumn(
        "as_of", F.to_date("export_date", "yyyyMMdd"))
    bulk = loads.scd2_versions(df, ["k"], ["v"], "as_of", ["seq"])
    assert bulk.where("is_active").groupBy("k").count().where("count <> 1").count() == 0
    table = spark.createDataFrame([], "k string, v string, start_date date, end_date date, "
                                      "is_active boolean")
    for day in sorted({d for _, d, _, _ in rows}):
        batch = df.where(F.col("as_of") == dt.date(2024, 9, day))
        table, _ = loads.load_scd2(table, batch, ["k"], ["v"], F.col("as_of"), ["seq"])
        table = spark.createDataFrame(table.collect(), table.schema)
    assert sorted(table.collect(), key=_key) == sorted(bulk.collect(), key=_key)


@SETTINGS
@given(values=st.lists(st.integers(0, 10**12), min_size=1, max_size=12))
def test_daily_changes_sum_to_last_minus_first(spark, values):
    fact = spark.createDataFrame(
        [("c", dt.date(2024, 9, 1) + dt.timedelta(days=2 * i), v) for i, v in enumerate(values)],
        "channel_id string, d_date date, view_count bigint")
    dates = fact.select("d_date")
    changes = measures.channel_change(fact, dates, "view_count", "chg")
    assert changes.agg(F.sum("chg")).first()[0] == values[-1] - values[0]


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    from vidstar.plans.io import table
    from vidstar.operators import star

    landed = table(spark, mid_dir, "video_details")
    one = star.fact_video_detail(landed.repartition(1))
    many = star.fact_video_detail(landed.repartition(13, "source_file"))
    assert sorted(one.collect(), key=_key) == sorted(many.collect(), key=_key)
