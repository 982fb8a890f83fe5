"""Jobs over behaviour records: hot items, hourly page views and visitors, mixes.

Behaviour record: user_id, item_id, category_id, behavior, ts (epoch seconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.timefmt import hour_label_of_seconds, seconds_to_millis, utc_hour_label, utc_millis_text
from eventide.operators.ranking import render_ranking, top_n_per_group
from eventide.operators.windows import sliding_counts
from eventide.sources.tables import read_table

# Hot-items defaults: a 60 minute window sliding by 5 minutes, top 4 items.
HOUR_MS = 3_600_000
FIVE_MIN_MS = 300_000
TOP_N = 4
VIEW = "pv"


def _behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior")


def item_view_counts_sliding(behavior: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = FIVE_MIN_MS,
                             keys=("item_id",), view_value: str = VIEW, near=()) -> DataFrame:
    """Views per item in every sliding window: (window_end ms, *keys, view_count).

    Only rows whose behavior equals ``view_value`` exactly count (case and
    spaces matter); repeated rows count each time. ``near`` keys gather
    the counts for a ranking, as in ``sliding_counts``; the rows then begin with their ``span``.
    """
    views = (behavior.where(F.col("behavior") == F.lit(view_value))
                     .select(*keys, seconds_to_millis("ts").alias("t_ms")))
    counts = sliding_counts(views, list(keys), "t_ms", size_ms, slide_ms, count_col="view_count", near=near)
    return counts.select(*(["span"] if near else []), "window_end", *keys, "view_count")


def hot_items(behavior: DataFrame, n: int = TOP_N, size_ms: int = HOUR_MS, slide_ms: int = FIVE_MIN_MS,
              rank_type: str = "int") -> DataFrame:
    """Top ``n`` items by views in every sliding window, ties by item_id ascending.

    Columns: window_end (epoch ms), rank, item_id, view_count.
    """
    counts = item_view_counts_sliding(behavior, size_ms, slide_ms)
    ranked = top_n_per_group(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id")], n,
                             rank_type=rank_type)
    return ranked.select("window_end", "rank", "item_id", "view_count")


def hot_items_per_category(behavior: DataFrame, n: int = TOP_N, size_ms: int = HOUR_MS,
                           slide_ms: int = FIVE_MIN_MS) -> DataFrame:
    """Top ``n`` items of each category in every sliding window; null categories are dropped."""
    known = behavior.where(F.col("category_id").isNotNull())
    counts = item_view_counts_sliding(known, size_ms, slide_ms, keys=("category_id", "item_id"),
                                      near=["category_id"])
    ranked = top_n_per_group(counts, ["category_id", "window_end", "span"],
                             [F.col("view_count").desc(), F.col("item_id")], n)
    return ranked.select("window_end", "category_id", "rank", "item_id", "view_count")


def hot_items_report(ranked: DataFrame) -> DataFrame:
    """One text block per window, as the ranking is printed.

    'time: <window_end - 1 ms as yyyy-MM-dd HH:mm:ss.SSS UTC>' then
    'No <rank>: item_id=<item_id> views=<view_count>' per rank, joined by line feeds.
    """
    header = F.concat(F.lit("time: "), utc_millis_text(F.col("window_end") - F.lit(1)))
    line = F.format_string("No %d: item_id=%d views=%d", F.col("rank"), F.col("item_id"), F.col("view_count"))
    return render_ranking(ranked, "window_end", header, line)


def hourly_pv_uv(behavior: DataFrame) -> DataFrame:
    """Per UTC hour label dt: pv = all rows (no behaviour filter), uv = exact distinct user_id."""
    return (behavior.select(hour_label_of_seconds("ts").alias("dt"), "user_id")
                    .groupBy("dt")
                    .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv")))


# Nominal entries of the theta sketch: exact up to this many distinct users per
# hour, relative standard error about 1/sqrt(k) (0.8%) beyond.
UV_SKETCH_LG_K = 14


def hourly_uv_approx(behavior: DataFrame, lg_k: int = UV_SKETCH_LG_K) -> DataFrame:
    """Per hour: exact pv and an estimate of distinct users from a mergeable theta sketch.

    The sketch keeps at most 2^lg_k hashes per hour, is exact below that and
    merges partial sketches map-side, so the result does not depend on row
    order or on how rows are split between tasks.
    """
    return (behavior.select(hour_label_of_seconds("ts").alias("dt"), "user_id")
                    .groupBy("dt")
                    .agg(F.count(F.lit(1)).alias("pv"),
                         F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_k)).alias("uv_estimate"))
                    .select("dt", "pv", F.col("uv_estimate").cast("long").alias("uv_estimate")))


def behavior_mix_hourly(behavior: DataFrame) -> DataFrame:
    """Per (hour label, behavior exactly as stored): rows and exact distinct users."""
    return (behavior.select(hour_label_of_seconds("ts").alias("dt"), "behavior", "user_id")
                    .groupBy("dt", "behavior")
                    .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


def behavior_ordered_by_user(behavior: DataFrame) -> DataFrame:
    """The whole table in ascending user_id order (a range-partitioned global sort).

    Rows of one user may come in any order, so ts and item_id break ties: the
    range partitioner can then split a very heavy user across several tasks
    instead of sorting all of that user's rows in one.
    """
    return behavior.orderBy("user_id", "ts", "item_id")


def behavior_distinct_rows(behavior: DataFrame) -> DataFrame:
    """One row per distinct record; nulls compare equal, any difference keeps both."""
    return behavior.distinct()


# ---------------------------------------------------------------------------
# The shared event table read as behaviour records.

EVENT_BEHAVIOR = {"view": "pv", "purchase": "buy", "click": "cart", "signup": "fav"}


def events_as_behavior(events: DataFrame) -> DataFrame:
    """Adapt the event table: item_id is integer key k of props; event time in ms (truncated)."""
    props = F.try_parse_json("props")
    # Only a JSON integer counts; text that looks like one doesn't.
    whole = F.schema_of_variant(F.variant_get(props, "$.k", "variant")).isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    behavior = F.coalesce(
        *[F.when(F.col("event_type") == F.lit(k), F.lit(v)) for k, v in EVENT_BEHAVIOR.items()],
        F.col("event_type"))
    return events.select(
        F.col("user_id"),
        F.when(whole, F.try_variant_get(props, "$.k", "long")).alias("item_id"),
        behavior.alias("behavior"),
        F.unix_millis("ts").alias("t_ms"))


def hot_items_events(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """Hot items over the event table: views are event_type 'view' with an integer props.k."""
    views = events_as_behavior(events).where((F.col("behavior") == F.lit(VIEW)) & F.col("item_id").isNotNull())
    counts = sliding_counts(views, ["item_id"], "t_ms", HOUR_MS, FIVE_MIN_MS, count_col="view_count")
    ranked = top_n_per_group(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id")], n,
                             rank_type="long")
    return ranked.select("window_end", "rank", "item_id", "view_count")


def hourly_pv_uv_events(events: DataFrame) -> DataFrame:
    """Hourly pv (all rows) and exact distinct users over the event table."""
    return (events.select(utc_hour_label(F.unix_millis("ts")).alias("dt"), "user_id")
                  .groupBy("dt").agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv")))


# ---------------------------------------------------------------------------
# (spark, base_dir) forms.

def hot_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items(_behavior(spark, base_dir))


def item_view_counts_sliding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_view_counts_sliding(_behavior(spark, base_dir))


def hot_items_per_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_per_category(_behavior(spark, base_dir))


def hot_items_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_report(hot_items(_behavior(spark, base_dir)))


def hourly_pv_uv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_pv_uv(_behavior(spark, base_dir))


def hourly_uv_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_uv_approx(_behavior(spark, base_dir))


def behavior_mix_hourly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior_mix_hourly(_behavior(spark, base_dir))


def behavior_ordered_by_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior_ordered_by_user(_behavior(spark, base_dir))


def behavior_distinct_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior_distinct_rows(_behavior(spark, base_dir))


def hot_items_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_events(read_table(spark, base_dir, "events"))


def hourly_pv_uv_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_pv_uv_events(read_table(spark, base_dir, "events"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named after the raw tables.
# Sliding hourly windows every 5 minutes: window k = 0..11 of a row ends at
# its 5-minute bucket + 60 minutes - k * 5 minutes.
ITEM_VIEW_COUNTS_SLIDING_SQL = """
WITH pv AS (SELECT item_id, (ts * 1000 // 300000) * 300000 AS b FROM user_behavior WHERE behavior = 'pv')
SELECT b + 3600000 - k * 300000 AS window_end, item_id, count(*) AS view_count
FROM pv, range(0, 12) AS t(k) GROUP BY 1, 2
"""

HOT_ITEMS_SQL = f"""
WITH c AS ({ITEM_VIEW_COUNTS_SLIDING_SQL}),
r AS (SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
             item_id, view_count FROM c)
SELECT window_end, rank, item_id, view_count FROM r WHERE rank <= 4
"""

HOT_ITEMS_PER_CATEGORY_SQL = """
WITH pv AS (SELECT category_id, item_id, (ts * 1000 // 300000) * 300000 AS b FROM user_behavior
            WHERE behavior = 'pv' AND category_id IS NOT NULL),
c AS (SELECT b + 3600000 - k * 300000 AS window_end, category_id, item_id, count(*) AS view_count
      FROM pv, range(0, 12) AS t(k) GROUP BY 1, 2, 3),
r AS (SELECT window_end, category_id,
             CAST(row_number() OVER (PARTITION BY window_end, category_id ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
             item_id, view_count FROM c)
SELECT * FROM r WHERE rank <= 4
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH h AS ({HOT_ITEMS_SQL})
SELECT window_end,
       'time: ' || strftime(make_timestamp((window_end - 1) * 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10) ||
       string_agg('No ' || rank || ': item_id=' || item_id || ' views=' || view_count, chr(10) ORDER BY rank) AS report
FROM h GROUP BY window_end
"""

HOURLY_PV_UV_SQL = """
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:00') AS dt, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior GROUP BY 1
"""

BEHAVIOR_MIX_HOURLY_SQL = """
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:00') AS dt, behavior,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM user_behavior GROUP BY 1, 2
"""

BEHAVIOR_ORDERED_BY_USER_SQL = "SELECT * FROM user_behavior ORDER BY user_id"

BEHAVIOR_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM user_behavior"

HOT_ITEMS_EVENTS_SQL = """
WITH v AS (SELECT TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS item_id,
                  (epoch_us(ts) // 1000 // 300000) * 300000 AS b
           FROM events WHERE event_type = 'view' AND ts IS NOT NULL),
c AS (SELECT b + 3600000 - k * 300000 AS window_end, item_id, count(*) AS view_count
      FROM v, range(0, 12) AS t(k) WHERE item_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank,
             item_id, view_count FROM c)
SELECT window_end, CAST(rank AS BIGINT) AS rank, item_id, view_count FROM r WHERE rank <= 4
"""

HOURLY_PV_UV_EVENTS_SQL = """
SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM events GROUP BY 1
"""
