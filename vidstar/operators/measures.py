"""Dashboard measures over the star schema.

A dashboard selection becomes arguments: a date range ``[lo, hi]`` (either
end optional) and, where it applies, a channel set. The range is applied
before any comparison with a previous date. "Latest" and "first" are the
greatest and least ``dim_date`` dates in the range, the same for every
channel; they are scalar subqueries, computed once and used as constants,
so no measure joins a fact against a one-row table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidstar.functions import export_date_from_path, quarter_no, safe_divide, to_count, yyyymmdd_to_date
from vidstar.functions.calendar import utc_day

DateLike = dt.date | str | None


def in_range(col: str | Column, lo: DateLike = None, hi: DateLike = None) -> Column:
    """Whether a date column lies in ``[lo, hi]``; open ends always pass."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo).cast("date"))
    if hi is not None:
        cond = cond & (c <= F.lit(hi).cast("date"))
    return cond


def selected_dates(dim_date: DataFrame, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """The ``dim_date`` days inside the range."""
    return dim_date.select("d_date").where(in_range("d_date", lo, hi))


def period_bounds(dim_date: DataFrame, lo: DateLike = None,
                  hi: DateLike = None) -> tuple[Column, Column]:
    """Least and greatest selected dates from one scalar subquery.

    Both ends are fields of the same subquery, which Spark runs once and
    uses as a constant wherever either end appears.
    """
    bounds = selected_dates(dim_date, lo, hi).agg(
        F.struct(F.min("d_date").alias("first"), F.max("d_date").alias("last"))).scalar()
    return bounds.getField("first"), bounds.getField("last")


def first_date(dim_date: DataFrame, lo: DateLike = None, hi: DateLike = None) -> Column:
    """Least selected date, as a scalar subquery."""
    return period_bounds(dim_date, lo, hi)[0]


def last_date(dim_date: DataFrame, lo: DateLike = None, hi: DateLike = None) -> Column:
    """Greatest selected date, as a scalar subquery."""
    return period_bounds(dim_date, lo, hi)[1]


def on_selected_dates(fact: DataFrame, dim_date: DataFrame, lo: DateLike = None,
                      hi: DateLike = None) -> DataFrame:
    """Fact rows whose date is a selected ``dim_date`` day.

    The day list is bounded by the calendar span, not by the data, so it is
    broadcast; the range also becomes a plain filter that reaches the scan.
    """
    days = F.broadcast(selected_dates(dim_date, lo, hi))
    return fact.where(in_range("d_date", lo, hi)).join(days, "d_date", "left_semi")


def change_from_previous(value: str, partition: Sequence[str], order: str = "d_date",
                         null_current_as_zero: bool = True) -> Column:
    """Value minus the value on the previous row of the partition.

    0 when there is no previous row or its value is NULL. With
    ``null_current_as_zero`` a NULL current value counts as 0; otherwise a
    NULL current value also gives 0.
    """
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    prev = F.lag(value).over(w)
    cur = F.coalesce(F.col(value), F.lit(0)) if null_current_as_zero else F.col(value)
    return F.when(prev.isNull() | cur.isNull(), F.lit(0)).otherwise(cur - prev).cast("bigint")


def select_period(fact_channel: DataFrame, dim_date: DataFrame, lo: DateLike = None,
                  hi: DateLike = None) -> DataFrame:
    """Channel fact rows in the range, flagging the first and last selected dates."""
    first, last = period_bounds(dim_date, lo, hi)
    rows = fact_channel.where(in_range("d_date", lo, hi))
    return rows.select(
        "channel_id",
        "d_date",
        "view_count",
        F.coalesce(F.col("d_date") == first, F.lit(False)).alias("is_first"),
        F.coalesce(F.col("d_date") == last, F.lit(False)).alias("is_last"),
    )


def channel_daily_growth(fact_channel: DataFrame, dim_date: DataFrame, lo: DateLike = None,
                         hi: DateLike = None) -> DataFrame:
    """Daily view, subscriber and video changes per channel.

    The previous row is the channel's row on its closest earlier selected
    date; calendar gaps are not filled. One window, partitioned by channel,
    computes all three changes.
    """
    rows = on_selected_dates(fact_channel, dim_date, lo, hi)
    part = ["channel_id"]
    return rows.select(
        "channel_id",
        "d_date",
        "view_count",
        "subscriber_count",
        "video_count",
        change_from_previous("view_count", part).alias("view_change"),
        change_from_previous("subscriber_count", part).alias("subscriber_change"),
        change_from_previous("video_count", part).alias("video_change"),
    )


def channel_change(fact_channel: DataFrame, dim_date: DataFrame, value: str, out: str,
                   lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """One channel counter's daily change (views, subscribers or videos)."""
    rows = on_selected_dates(fact_channel, dim_date, lo, hi)
    return rows.select("channel_id", "d_date",
                       change_from_previous(value, ["channel_id"]).alias(out))


def video_total_change(fact_video: DataFrame, dim_date: DataFrame, value: str, prefix: str,
                       lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Daily total of a video counter over all videos, and its change.

    Totals are one row per date, so the window over them is small however
    many videos there are.
    """
    rows = on_selected_dates(fact_video, dim_date, lo, hi)
    totals = rows.groupBy("d_date").agg(F.sum(value).cast("bigint").alias(f"{prefix}_total"))
    return totals.select(
        "d_date",
        f"{prefix}_total",
        change_from_previous(f"{prefix}_total", []).alias(f"{prefix}_change"),
    )


def video_view_growth(fact_video: DataFrame, lo: DateLike = None,
                      hi: DateLike = None) -> DataFrame:
    """Views gained per video per snapshot day against its previous snapshot."""
    rows = fact_video.where(in_range("d_date", lo, hi))
    w = Window.partitionBy("video_id").orderBy("d_date")
    prev_date = F.lag("d_date").over(w)
    return rows.select(
        "video_id",
        "d_date",
        change_from_previous("video_view_count", ["video_id"],
                             null_current_as_zero=False).alias("view_change"),
        F.datediff("d_date", prev_date).cast("int").alias("days_since_previous"),
    )


def channel_latest(fact_channel: DataFrame, dim_date: DataFrame, value: str,
                   lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Each channel's value on the last selected date (NULL without a row there)."""
    last = last_date(dim_date, lo, hi)
    per_channel = fact_channel.groupBy("channel_id").agg(
        F.max(F.when(F.col("d_date") == last, F.col(value))).alias(value)
    )
    return per_channel.select("channel_id", last.alias("d_latest"),
                              F.col(value).cast("bigint").alias(value))


def video_latest_total(fact_video: DataFrame, dim_date: DataFrame, value: str, out: str,
                       lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Sum of a video counter over all videos on the last selected date."""
    last = last_date(dim_date, lo, hi)
    on_last = fact_video.where(F.col("d_date") == last)
    return on_last.agg(F.sum(value).cast("bigint").alias(out)).select(
        last.alias("d_latest"), out
    )


def kpi_cards(fact_channel: DataFrame, fact_video: DataFrame, dim_date: DataFrame,
              lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """One row of the five latest totals for the selected period."""
    last = last_date(dim_date, lo, hi)
    videos = fact_video.where(F.col("d_date") == last)
    # Both video totals come from one subquery, so the facts are read once.
    totals = videos.agg(F.struct(F.sum("video_like_count").alias("likes"),
                                 F.sum("video_comment_count").alias("comments"))).scalar()
    likes, comments = totals.getField("likes"), totals.getField("comments")
    channels = fact_channel.where(F.col("d_date") == last).agg(
        F.sum("subscriber_count").alias("subscribers"),
        F.sum("video_count").alias("videos"),
        F.sum("view_count").alias("views"),
    )
    return channels.select(
        last.alias("d_latest"),
        F.col("subscribers").cast("bigint"),
        F.col("videos").cast("bigint"),
        F.col("views").cast("bigint"),
        likes.cast("bigint").alias("likes"),
        comments.cast("bigint").alias("comments"),
    )


def views_gained_per_video(fact_video: DataFrame, dim_date: DataFrame, lo: DateLike = None,
                           hi: DateLike = None) -> DataFrame:
    """Per video: summed views on the last and on the first selected date.

    One row per video with a fact row in the range (partial aggregation on
    the map side, so a video's many daily rows never travel together).
    """
    first, last = period_bounds(dim_date, lo, hi)
    rows = on_selected_dates(fact_video, dim_date, lo, hi)
    return rows.groupBy("video_id").agg(
        F.sum(F.when(F.col("d_date") == last, F.col("video_view_count"))).alias("on_last"),
        F.sum(F.when(F.col("d_date") == first, F.col("video_view_count"))).alias("on_first"),
    )


def _gained(on_last: str = "on_last", on_first: str = "on_first") -> Column:
    """Last minus first; a missing side counts as 0, both missing is NULL."""
    return F.when(F.col(on_last).isNull() & F.col(on_first).isNull(), F.lit(None)).otherwise(
        F.coalesce(on_last, F.lit(0)) - F.coalesce(on_first, F.lit(0))).cast("bigint")


def views_gained_by(fact_video: DataFrame, dim_date: DataFrame, labels: DataFrame,
                    group_col: str, default_label: str | None = None, lo: DateLike = None,
                    hi: DateLike = None) -> DataFrame:
    """Views gained in the period and per video, grouped by a video label.

    ``labels`` maps ``video_id`` to ``group_col``; videos without a label go
    to ``default_label`` (NULL when none is given).
    """
    per_video = views_gained_per_video(fact_video, dim_date, lo, hi)
    labelled = per_video.join(labels.select("video_id", group_col), "video_id", "left")
    if default_label is not None:
        labelled = labelled.withColumn(group_col,
                                       F.coalesce(group_col, F.lit(default_label)))
    grouped = labelled.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("on_last").alias("on_last"),
        F.sum("on_first").alias("on_first"),
    )
    return grouped.select(
        group_col,
        F.col("videos").cast("bigint"),
        _gained().alias("views_gained"),
        safe_divide(_gained(), F.col("videos")).alias("view_per_video"),
    )


def view_per_video(fact_video: DataFrame, dim_date: DataFrame, durations: DataFrame,
                   lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Average views gained per video in the period, by duration group.

    ``durations`` has ``video_id`` and ``duration_group``. Views gained are
    the group's summed views on the last selected date minus those on the
    first; a missing sum counts as 0 and both missing gives NULL. The divisor
    counts videos seen on any selected date, so a video that first appears
    mid-period contributes its whole count.
    """
    return views_gained_by(fact_video, dim_date, durations, "duration_group", "1. <=5m",
                           lo, hi)


def top_videos_by_growth(fact_video: DataFrame, dim_date: DataFrame, video_channels: DataFrame,
                         top: int = 5, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Each channel's ``top`` videos by views gained in the period.

    Ties go to the smaller video id; videos without a known gain rank last.
    The ranking window sees one row per video of a channel, and Spark's
    group limit keeps at most ``top`` rows per channel before the shuffle.
    """
    per_video = views_gained_per_video(fact_video, dim_date, lo, hi).select(
        "video_id", _gained().alias("views_gained"))
    ranked = per_video.join(video_channels.select("video_id", "channel_id"), "video_id")
    w = Window.partitionBy("channel_id").orderBy(F.col("views_gained").desc_nulls_last(),
                                                 F.col("video_id").asc())
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("channel_id", F.col("rank").cast("int"), "video_id", "views_gained"))


def channel_engagement(fact_video: DataFrame, dim_date: DataFrame, video_channels: DataFrame,
                       lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Per channel and selected day: its videos' views, likes and comments, and
    the engagement rate (likes + comments) / views, 0 without views."""
    rows = on_selected_dates(fact_video, dim_date, lo, hi).join(
        video_channels.select("video_id", "channel_id"), "video_id")
    sums = rows.groupBy("channel_id", "d_date").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("video_view_count").alias("views"),
        F.sum("video_like_count").alias("likes"),
        F.sum("video_comment_count").alias("comments"),
    )
    engaged = F.coalesce("likes", F.lit(0)) + F.coalesce("comments", F.lit(0))
    return sums.select(
        "channel_id", "d_date",
        F.col("videos").cast("bigint"),
        F.col("views").cast("bigint"),
        F.col("likes").cast("bigint"),
        F.col("comments").cast("bigint"),
        safe_divide(engaged, F.coalesce("views", F.lit(0))).alias("engagement_rate"),
    )


def date_hierarchy_rollup(fact_channel: DataFrame, dim_date: DataFrame, lo: DateLike = None,
                          hi: DateLike = None) -> DataFrame:
    """Daily view changes and summed view counts rolled up Year > Quarter > Month > Day.

    Channels are first summed per date (one row per day), so the rollup's
    row expansion works on the small per-day table.
    """
    rows = on_selected_dates(fact_channel, dim_date, lo, hi).select(
        "d_date",
        "view_count",
        change_from_previous("view_count", ["channel_id"]).alias("view_change"),
    )
    daily = rows.groupBy("d_date").agg(
        F.sum("view_change").alias("view_change"),
        F.sum("view_count").alias("view_sum"),
    ).select(
        F.year("d_date").cast("int").alias("year"),
        quarter_no(F.month("d_date")).alias("quarter_no"),
        F.month("d_date").cast("int").alias("month_no"),
        "d_date",
        "view_change",
        "view_sum",
    )
    rolled = daily.rollup("year", "quarter_no", "month_no", "d_date").agg(
        F.sum("view_change").cast("bigint").alias("view_change"),
        F.sum("view_sum").cast("bigint").alias("view_sum"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "day")
        .when(F.col("_gid") == 1, "month")
        .when(F.col("_gid") == 3, "quarter")
        .when(F.col("_gid") == 7, "year")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "year", "quarter_no", "month_no", "d_date",
                         "view_change", "view_sum")


def channel_trend(fact_channel: DataFrame, dim_date: DataFrame, lo: DateLike = None,
                  hi: DateLike = None, channels: Sequence[str] | None = None) -> DataFrame:
    """Views and subscribers summed over the selected channels, per selected date."""
    rows = fact_channel.where(in_range("d_date", lo, hi))
    if channels is not None:
        rows = rows.where(F.col("channel_id").isin(list(channels)))
    sums = rows.groupBy("d_date").agg(
        F.sum("view_count").cast("bigint").alias("view_count"),
        F.sum("subscriber_count").cast("bigint").alias("subscriber_count"),
    )
    return selected_dates(dim_date, lo, hi).join(sums, "d_date", "left")


def star_join(fact: DataFrame, dim: DataFrame, key: str, by: Sequence[str],
              values: Sequence[str], dim_filter: Column | None = None) -> DataFrame:
    """Slice a fact by dimension attributes: sum ``values`` per ``by``.

    A filter on the dimension reaches the fact as a semi join before the
    grouping join, the way a dashboard slicer narrows a visual. Only the key
    and the grouping attributes of the dimension travel in the join.
    """
    if dim_filter is not None:
        fact = fact.join(dim.where(dim_filter).select(key).distinct(), key, "left_semi")
    attrs = dim.select(key, *[c for c in by if c != key]).distinct()
    joined = fact.join(attrs, key, "left")
    return joined.groupBy(*by).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def views_by_playlist(fact_video: DataFrame, titles: DataFrame) -> DataFrame:
    """Video fact rows and views per day and playlist title.

    ``titles`` has ``video_id`` and ``playlist_title``; a video not in it
    falls in the NULL title group.
    """
    joined = fact_video.join(titles.select("video_id", "playlist_title"), "video_id", "left")
    return joined.groupBy("d_date", "playlist_title").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("video_view_count").cast("bigint").alias("view_count"),
    )


def growth_by_attribute(fact_video: DataFrame, attributes: DataFrame, lo: DateLike = None,
                        hi: DateLike = None) -> DataFrame:
    """Daily view, like and comment growth by every attribute of the videos, in one pass.

    ``attributes`` has ``video_id`` and one text column for each attribute.
    Changes are taken per video before they are summed. Videos without a
    value, or without a row in ``attributes``, count under NULL, so on each
    day the sums over all values are the same for every attribute.
    """
    def change(value: str, out: str) -> Column:
        return change_from_previous(value, ["video_id"], null_current_as_zero=False).alias(out)

    rows = fact_video.where(in_range("d_date", lo, hi)).select(
        "video_id", "d_date", change("video_view_count", "view_change"),
        change("video_like_count", "like_change"), change("video_comment_count", "comment_change"))
    names = [c for c in attributes.columns if c != "video_id"]
    pairs = F.array(*[F.struct(F.lit(n).alias("attribute"), F.col(n).alias("attribute_value")) for n in names])
    long = rows.join(attributes, "video_id", "left").select(
        "d_date", "view_change", "like_change", "comment_change", F.inline(pairs))
    return long.groupBy("d_date", "attribute", "attribute_value").agg(
        *[F.sum(c).alias(c) for c in ("view_change", "like_change", "comment_change")])


def _value_range(value: str) -> Column:
    """Number that rises with an integer and takes about 900 values for each power of ten."""
    digits = F.abs(value).cast("string")
    return F.signum(value).cast("int") * (F.length(digits) * 1000 + F.substring(digits, 1, 3).cast("int"))


def view_curve_by_age(fact_video: DataFrame, video_channels: DataFrame, published: DataFrame) -> DataFrame:
    """Median views of a channel's videos at each age in days.

    ``published`` has ``video_id`` and ``publish_date``. The median is exact.
    Videos of a channel and age are counted by ranges of views first; only
    the ranges that hold the middle values are looked into, so no group is
    sorted as a whole.
    """
    group = ["channel_id", "age_days"]
    aged = fact_video.where("video_view_count IS NOT NULL").join(published, "video_id").select(
        "video_id", F.date_diff("d_date", "publish_date").alias("age_days"), F.col("video_view_count").alias("views"))
    counts = aged.where("age_days >= 0").join(video_channels.select("video_id", "channel_id"), "video_id").groupBy(
        *group, _value_range("views").alias("range"), "views").agg(F.count("*").alias("n"))
    rising = Window.partitionBy(*group).orderBy("range")
    ranges = counts.groupBy(*group, "range").agg(F.sum("n").alias("n")).select(
        *group, "range", F.sum("n").over(Window.partitionBy(*group)).alias("videos"),
        (F.sum("n").over(rising) - F.col("n")).alias("below"), F.sum("n").over(rising).alias("upto"))
    # The middle values are the (n + 1) / 2 th and the (n + 2) / 2 th, both rounded down.
    lower, upper = F.expr("(videos + 1) DIV 2"), F.expr("(videos + 2) DIV 2")
    holding = ranges.where((F.col("below") < upper) & (F.col("upto") >= lower))
    within = Window.partitionBy(*group, "range").orderBy("views")
    upto = F.col("below") + F.sum("n").over(within)
    middle = counts.join(holding.drop("upto"), [*group, "range"]).select(*group, "videos", "views", (upto - F.col("n")).alias("below"), upto.alias("upto"))
    holds = lambda place: (F.col("below") < place) & (F.col("upto") >= place)
    return middle.groupBy(*group, "videos").agg(
        ((F.max(F.when(holds(lower), F.col("views"))) + F.max(F.when(holds(upper), F.col("views")))) / 2).alias("median_views")
    ).select("channel_id", "age_days", "videos", F.col("median_views").cast("double"))


def _long(measures: dict[str, Column], **keys: Column) -> Column:
    """One row of the dashboard table for each measure, as an array."""
    columns = {"channel_id": "string", "d_date": "date", "duration_group": "string"}
    return F.array(*[
        F.struct(F.lit(name).alias("measure"),
                 *[keys.get(c, F.lit(None)).cast(t).alias(c) for c, t in columns.items()],
                 value.cast("double").alias("value"))
        for name, value in measures.items()])


def _channel_measures(fact_channel: DataFrame, dim_date: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Daily changes and latest counts of each channel, from one pass over the fact."""
    last = last_date(dim_date, lo, hi)
    days = F.broadcast(selected_dates(dim_date, lo, hi).withColumn("_selected", F.lit(True)))
    rows = fact_channel.join(days, "d_date", "left")
    own = Window.partitionBy("channel_id")
    counts = {"view": "view_count", "subscriber": "subscriber_count", "video": "video_count"}
    latest = {f"count_{n}_latest": F.max(F.when(F.col("d_date") == last, F.col(c))).over(own) for n, c in counts.items()}
    wide = rows.select(
        "channel_id", "d_date", "_selected", (F.row_number().over(own.orderBy("d_date")) == 1).alias("_once"),
        *[v.alias(n) for n, v in latest.items()],
        *[change_from_previous(c, ["channel_id", "_selected"]).alias(f"{n}_per_day") for n, c in counts.items()])
    channel = F.col("channel_id")
    return wide.select(F.inline(F.concat(
        F.when(F.col("_selected"), _long({f"{n}_per_day": F.col(f"{n}_per_day") for n in counts}, channel_id=channel, d_date=F.col("d_date")))
        .otherwise(F.array()),
        F.when(F.col("_once"), _long({n: F.col(n) for n in latest}, channel_id=channel, d_date=last)).otherwise(F.array()))))


def _video_measures(fact_video: DataFrame, dim_date: DataFrame, durations: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Growth and latest totals over all videos, and views gained by duration group.

    All of them come from one small table of daily sums by duration group. A
    video is counted on the first of its selected days.
    """
    first, last = period_bounds(dim_date, lo, hi)
    rows = on_selected_dates(fact_video, dim_date, lo, hi).withColumn(
        "_first", F.row_number().over(Window.partitionBy("video_id").orderBy("d_date")) == 1)
    group = F.coalesce("duration_group", F.lit("1. <=5m")).alias("duration_group")
    daily = rows.join(durations.select("video_id", "duration_group"), "video_id", "left").groupBy("d_date", group).agg(
        F.count_if("_first").alias("videos"), F.sum("video_view_count").alias("views"),
        F.sum("video_like_count").alias("likes"), F.sum("video_comment_count").alias("comments"))

    totals = daily.groupBy("d_date").agg(F.sum("likes").alias("likes"), F.sum("comments").alias("comments"))
    growth = totals.select("d_date", change_from_previous("likes", []).alias("likes"), change_from_previous("comments", []).alias("comments"))
    growth = growth.select(F.inline(_long({"like_per_day": F.col("likes"), "comment_per_day": F.col("comments")}, d_date=F.col("d_date"))))
    on = lambda day, value: F.sum(F.when(F.col("d_date") == day, F.col(value)))
    latest = daily.agg(on(last, "likes").alias("likes"), on(last, "comments").alias("comments")).select(F.inline(_long(
        {"count_like_latest": F.col("likes"), "count_comment_latest": F.col("comments")}, d_date=last)))
    gained = daily.groupBy("duration_group").agg(
        F.sum("videos").alias("videos"), on(last, "views").alias("on_last"), on(first, "views").alias("on_first"))
    per_video = gained.select(F.inline(_long(
        {"view_per_video": safe_divide(_gained(), F.col("videos"))}, duration_group=F.col("duration_group"))))
    return growth.unionByName(latest).unionByName(per_video)


def dashboard(fact_channel: DataFrame, fact_video: DataFrame, dim_date: DataFrame, durations: DataFrame,
              video_channels: DataFrame, lo: DateLike = None, hi: DateLike = None,
              channels: Sequence[str] | None = None) -> DataFrame:
    """Every dashboard measure for the selected dates and channels, in one long table.

    Columns: ``measure``, ``channel_id``, ``d_date`` and ``duration_group``
    (NULL where the measure has no such key) and ``value``. With ``channels``
    only these and their videos count, a video of several channels once; the
    first and last selected dates still come from all of ``dim_date``.
    """
    if channels is not None:
        chosen = F.col("channel_id").isin(list(channels))
        fact_channel = fact_channel.where(chosen)
        fact_video = fact_video.join(video_channels.where(chosen).select("video_id").distinct(), "video_id", "left_semi")
    return _channel_measures(fact_channel, dim_date, lo, hi).unionByName(
        _video_measures(fact_video, dim_date, durations, lo, hi))


def channel_engagement_range(fact_video: DataFrame, video_channels: DataFrame, lo: DateLike = None,
                             hi: DateLike = None) -> DataFrame:
    """Views, likes, comments and engagement rate of each channel's videos on every day of a range with rows.

    Each pair of ``video_channels`` counts, so a video of two channels is in both.
    """
    rows = fact_video.where(in_range("d_date", lo, hi)).join(video_channels.select("video_id", "channel_id"), "video_id")
    sums = rows.groupBy("channel_id", "d_date").agg(
        F.sum("video_view_count").alias("views"), F.sum("video_like_count").alias("likes"),
        F.sum("video_comment_count").alias("comments"))
    engaged = F.coalesce("likes", F.lit(0)) + F.coalesce("comments", F.lit(0))
    return sums.withColumn("engagement_rate", safe_divide(engaged, F.coalesce("views", F.lit(0))))


def duration_changes(daily: DataFrame) -> DataFrame:
    """Days on which a video's duration differs from its closest earlier snapshot, NULL being a value of its own.

    ``daily`` has one row per ``video_id`` and ``d_date``, with ``video_duration``.
    """
    by_day = Window.partitionBy("video_id").orderBy("d_date")
    compared = daily.select(
        "video_id", "d_date", F.lag("d_date").over(by_day).alias("previous_date"),
        F.lag("video_duration").over(by_day).alias("old_duration"), F.col("video_duration").alias("new_duration"))
    return compared.where("previous_date IS NOT NULL AND old_duration IS DISTINCT FROM new_duration")


def growth_by_title(growth: DataFrame, titles: DataFrame) -> DataFrame:
    """Views that each video gained under each of its titles, and per day.

    ``growth`` is the result of :func:`video_view_growth`, ``titles`` the title
    history (``start_date`` and ``end_date`` inclusive, an open end NULL). The
    growth up to the first day with a new title counts for the new title.
    """
    spans = titles.select("video_id", "start_date", "end_date", "video_title")
    valid = (F.col("d_date") >= F.col("start_date")) & (F.col("end_date").isNull() | (F.col("d_date") <= F.col("end_date")))
    sums = growth.join(spans, "video_id").where(valid).groupBy("video_id", "start_date", "video_title").agg(
        F.sum("view_change").alias("views_gained"), F.sum(F.coalesce("days_since_previous", F.lit(0))).alias("days"))
    return sums.withColumn("views_per_day", safe_divide(F.col("views_gained"), F.col("days")))


def restated_growth(video_details: DataFrame) -> DataFrame:
    """Daily view growth that was published and that files written later have changed.

    A day's publication uses the files written up to that UTC day. The growth
    of a video's day is first published with the first file that holds it.
    It depends on the view counts of that day and of the closest earlier day
    known by then, so each row is compared with the rows written no later,
    within one video.
    """
    rows = video_details.select(
        "video_id", yyyymmdd_to_date(export_date_from_path("source_file")).alias("d_date"), "file_modified",
        utc_day("file_modified").alias("written"), to_count("video_view_count").alias("views")).where("d_date IS NOT NULL")
    # What each day of a video showed after each day of writing: a video has few of them.
    shown = rows.groupBy("video_id", "d_date", "written").agg(F.max_by("views", "file_modified").alias("views"))
    history = shown.groupBy("video_id").agg(F.array_sort(F.collect_list(F.struct("d_date", "written", "views"))).alias("all"))
    days = shown.groupBy("video_id", "d_date").agg(F.min("written").alias("first_published")).join(history, "video_id")

    def change(until: Column | None) -> Column:
        known = F.filter("all", lambda r: (r["d_date"] <= F.col("d_date")) & (F.lit(True) if until is None else r["written"] <= until))
        own = F.element_at(known, -1)
        earlier = F.filter(known, lambda r: r["d_date"] < F.col("d_date"))
        before = F.try_element_at(earlier, F.lit(-1))
        return F.coalesce(own["views"] - before["views"], F.lit(0)).cast("bigint")

    both = days.select("video_id", "d_date", "first_published", change(F.col("first_published")).alias("first_change"),
                       change(None).alias("final_change"))
    return both.where("first_change <> final_change")
