"""Jobs over access-log lines: parsing, routing, windows, lateness, rankings.

Line shape: '<ip> - - <dd/MM/yyyy:HH:mm:ss> <zone> <method> <url> ...'. Parsed
event: line_id, ip, event_time (epoch ms, UTC), time_zone, type (method, lower
case), url.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.parsing import LOG_EVENT_COLUMNS, parse_access_log
from eventide.functions.timefmt import utc_hour_label
from eventide.operators.arrival import max_before, running_aggregate
from eventide.operators.lateness import counted_window_counts, is_late
from eventide.operators.ranking import top_n_per_group
from eventide.operators.windows import as_timestamps, sliding_counts, tumbling_counts
from eventide.sources.tables import read_table

# Sliding log window: 10 s long, every 5 s, 3 s out-of-order bound, 10 s allowed lateness.
LOG_WINDOW_MS = 10_000
LOG_SLIDE_MS = 5_000
LOG_DELAY_MS = 3_000
LOG_LATENESS_MS = 10_000
# Arrival blocks of line_id used to compute watermarks without a global sort.
LINE_BLOCK = 1 << 16


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_lines")


def parse_with_status(lines: DataFrame) -> DataFrame:
    """Every line with its parse status ``_ok`` and parsed fields (one scan for both outputs)."""
    return parse_access_log(lines)


def access_log_parse(lines: DataFrame, keep=()) -> DataFrame:
    """Accepted lines as typed log events keyed by line_id."""
    return parse_with_status(lines).where("_ok").select(*LOG_EVENT_COLUMNS, *keep)


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines exactly as stored: line_id, received_at, value."""
    return parse_with_status(lines).where(~F.col("_ok")).select("line_id", "received_at", "value")


def method_routes(events: DataFrame) -> DataFrame:
    """POST rows routed 'main', GET rows 'side'; other methods go nowhere."""
    route = F.when(F.col("type") == "post", F.lit("main")).when(F.col("type") == "get", F.lit("side"))
    return (events.withColumn("route", route).where(F.col("route").isNotNull())
                  .select("line_id", "route", "ip", "event_time", "type", "url"))


def write_method_routes(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the main and side outputs as two tables, route=main and route=side, in one pass."""
    method_routes(events).write.mode(mode).partitionBy("route").parquet(path)


def with_watermark(events: DataFrame, delay_ms: int = LOG_DELAY_MS, block: int = LINE_BLOCK) -> DataFrame:
    """Add ``watermark``: the largest event_time among earlier parsed lines (line_id order) minus the delay."""
    blocked = F.floor(F.col("line_id") / F.lit(block))
    out = max_before(events, "event_time", "_max_before", blocked, ["line_id"])
    return out.withColumn("watermark", F.col("_max_before") - F.lit(delay_ms)).drop("_max_before")


def sliding_counts_with_lateness(events: DataFrame, size_ms: int = LOG_WINDOW_MS, slide_ms: int = LOG_SLIDE_MS,
                                 delay_ms: int = LOG_DELAY_MS, lateness_ms: int = LOG_LATENESS_MS,
                                 block: int = LINE_BLOCK) -> DataFrame:
    """Final window counts of the streaming job, evaluated exactly per row.

    A row counts in each of its windows not yet expired under the watermark it
    arrived with; the result is every window as if all had fired at the end.
    """
    marked = with_watermark(events, delay_ms, block)
    counts = counted_window_counts(marked, [], "event_time", "watermark", size_ms, slide_ms, lateness_ms,
                                   count_col="event_count")
    return as_timestamps(counts, "window_start", "window_end")


def late_rows(events: DataFrame, size_ms: int = LOG_WINDOW_MS, slide_ms: int = LOG_SLIDE_MS,
              delay_ms: int = LOG_DELAY_MS, lateness_ms: int = LOG_LATENESS_MS, block: int = LINE_BLOCK) -> DataFrame:
    """Rows too late for every window they belong to, with the watermark they met."""
    marked = with_watermark(events, delay_ms, block)
    return (marked.where(is_late(F.col("event_time"), F.col("watermark"), size_ms, slide_ms, lateness_ms))
                  .select("line_id", "ip", "event_time", "type", "url", "watermark"))


def window_counts_backfill(events: DataFrame, size_ms: int = LOG_WINDOW_MS, slide_ms: int = LOG_SLIDE_MS) -> DataFrame:
    """Sliding window counts over the whole history; no row is late."""
    counts = sliding_counts(events, [], "event_time", size_ms, slide_ms, count_col="event_count")
    return as_timestamps(counts, "window_start", "window_end")


def ip_request_counts(events_with_arrival: DataFrame, size_ms: int = 30_000) -> DataFrame:
    """Requests per ip in tumbling windows of arrival time; bounds are not output."""
    df = events_with_arrival.withColumn("_t", F.unix_millis("received_at"))
    return tumbling_counts(df, ["ip"], "_t", size_ms, count_col="request_count").select("ip", "request_count")


def url_counts(events: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Non-null urls per tumbling window of event time, with the window bounds."""
    counts = tumbling_counts(events, [], "event_time", size_ms, count_col="url_count", count_of="url")
    return as_timestamps(counts, "window_start", "window_end")


def hot_urls(events: DataFrame, n: int = 4, size_ms: int = 3_600_000, slide_ms: int = 300_000) -> DataFrame:
    """Top ``n`` GET urls per sliding hour, ties by url (code point order)."""
    gets = events.where(F.col("type") == "get").select("url", "event_time")
    counts = sliding_counts(gets, ["url"], "event_time", size_ms, slide_ms, count_col="requests")
    ranked = top_n_per_group(counts, ["window_end"], [F.col("requests").desc(), F.col("url")], n)
    return ranked.select("window_end", "rank", "url", "requests")


def search_success(events: DataFrame, wait_s: int = 1800, block_s: int = 3600) -> DataFrame:
    """For each search term: searches, clients, and searches after which the client opened an item within ``wait_s`` seconds.

    Requests are read backwards in time, so that the last item seen before a
    search is the next one opened. Hours of a client are read apart and then
    joined up, so that a busy client's requests are never in one task.
    """
    gets = events.where(F.col("type") == "get")
    parts = F.when(F.col("url").startswith("/search?"), F.split(F.expr("substring(url, 9)"), "&"))
    term = F.expr("substring(get(filter(parts, p -> startswith(p, 'q=') AND length(p) > 2), 0), 3)")
    marked = gets.withColumn("parts", parts).select("ip", (-F.col("event_time")).alias("back"), term.alias("term"), F.col("url").startswith("/item/").alias("item"))
    rows = (marked.where("item OR term IS NOT NULL").groupBy("ip", "back", "term").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("opened", F.when(F.col("term").isNull(), F.col("back"))))
    # An item opened in the very moment of a search counts: nulls, the items, come first.
    block = F.floor(F.col("back") / F.lit(1000 * block_s))
    rows = running_aggregate(rows, "opened", "next", block, ["back", "term"], keys=["ip"], how="max", materialize=True).where("term IS NOT NULL")
    led = F.coalesce(F.col("back") - F.col("next") <= F.lit(1000 * wait_s), F.lit(False))
    clients = rows.groupBy("term", "ip").agg(F.sum("n").alias("searches"), F.sum(F.when(led, F.col("n")).otherwise(0)).alias("led"))
    return clients.groupBy("term").agg(F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("clients"), F.sum("led").alias("led_to_item"))


def top_ips_hourly(events: DataFrame, n: int = 4) -> DataFrame:
    """Top ``n`` client ips by requests in each UTC hour of event time, ties by ip (code point order).

    A single heavy client is counted per (hour, ip) with map-side partial
    aggregation before any shuffle, and the ranking keeps at most ``n`` rows
    per hour and task before the shuffle by hour.
    """
    counts = tumbling_counts(events, ["ip"], "event_time", 3_600_000, count_col="requests")
    ranked = top_n_per_group(counts, ["window_start"], [F.col("requests").desc(), F.col("ip")], n)
    return as_timestamps(ranked, "window_start").select(
        F.col("window_start").alias("hour_start"), "rank", "ip", "requests")


def hourly_pv_uv(events: DataFrame) -> DataFrame:
    """Per UTC hour of event time: requests (all methods) and exact distinct ips."""
    return (events.select(utc_hour_label("event_time").alias("dt"), "ip")
                  .groupBy("dt").agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("ip").alias("uv")))


# ---------------------------------------------------------------------------
# (spark, base_dir) forms.

def access_log_parse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log_parse(_lines(spark, base_dir))


def access_log_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log_rejects(_lines(spark, base_dir))


def access_log_method_routes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return method_routes(access_log_parse(_lines(spark, base_dir)))


def access_log_sliding_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sliding_counts_with_lateness(access_log_parse(_lines(spark, base_dir)))


def access_log_late_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_rows(access_log_parse(_lines(spark, base_dir)))


def access_log_window_counts_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_counts_backfill(access_log_parse(_lines(spark, base_dir)))


def ip_request_counts_30s_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ip_request_counts(access_log_parse(_lines(spark, base_dir), keep=("received_at",)))


def url_counts_10s_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return url_counts(access_log_parse(_lines(spark, base_dir)))


def hot_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_urls(access_log_parse(_lines(spark, base_dir)))


def top_ips_hourly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_ips_hourly(access_log_parse(_lines(spark, base_dir)))


def search_success_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_success(access_log_parse(_lines(spark, base_dir)))


def access_log_hourly_pv_uv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_pv_uv(access_log_parse(_lines(spark, base_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named after the raw tables.

ACCESS_LOG_PARSE_STATUS_SQL = r"""
WITH t AS (
  SELECT line_id, received_at, value,
         regexp_split_to_array(regexp_replace(lower(value), '[ \t\n\r\f\v]+$', ''), '[ \t\n\r\f\v]+') AS tok
  FROM access_lines),
p AS (
  SELECT *, CASE WHEN regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN epoch_ms(try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S')) END AS event_time
  FROM t)
SELECT line_id, received_at, value, tok[1] AS ip, event_time, tok[5] AS time_zone, tok[6] AS type, tok[7] AS url,
       (len(tok) >= 7 AND event_time IS NOT NULL) AS ok
FROM p
"""

ACCESS_LOG_PARSE_SQL = f"""
SELECT line_id, ip, event_time, time_zone, type, url FROM ({ACCESS_LOG_PARSE_STATUS_SQL}) WHERE ok
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT line_id, received_at, value FROM ({ACCESS_LOG_PARSE_STATUS_SQL}) WHERE NOT ok
"""

ACCESS_LOG_METHOD_ROUTES_SQL = f"""
SELECT line_id, CASE type WHEN 'post' THEN 'main' ELSE 'side' END AS route, ip, event_time, type, url
FROM ({ACCESS_LOG_PARSE_SQL}) WHERE type IN ('post', 'get')
"""

_WATERMARKED_SQL = f"""
SELECT *, max(event_time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
FROM ({ACCESS_LOG_PARSE_SQL})
"""

ACCESS_LOG_SLIDING_COUNTS_SQL = f"""
WITH w AS ({_WATERMARKED_SQL}),
x AS (SELECT (event_time // 5000) * 5000 - k * 5000 AS s, wm FROM w, range(0, 2) AS t(k))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       count(*) AS event_count
FROM x WHERE wm IS NULL OR s + 10000 - 1 + 10000 > wm GROUP BY s
"""

ACCESS_LOG_LATE_ROWS_SQL = f"""
SELECT line_id, ip, event_time, type, url, wm AS watermark
FROM ({_WATERMARKED_SQL}) WHERE (event_time // 5000) * 5000 + 10000 - 1 + 10000 <= wm
"""

ACCESS_LOG_WINDOW_COUNTS_BACKFILL_SQL = f"""
WITH x AS (SELECT (event_time // 5000) * 5000 - k * 5000 AS s FROM ({ACCESS_LOG_PARSE_SQL}), range(0, 2) AS t(k))
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       count(*) AS event_count FROM x GROUP BY s
"""

IP_REQUEST_COUNTS_30S_SQL = f"""
SELECT ip, count(*) AS request_count
FROM ({ACCESS_LOG_PARSE_STATUS_SQL}) WHERE ok
GROUP BY epoch_us(received_at) // 30000000, ip
"""

URL_COUNTS_10S_SQL = f"""
SELECT make_timestamp((event_time // 10000) * 10000000) AS window_start,
       make_timestamp((event_time // 10000) * 10000000 + 10000000) AS window_end,
       count(url) AS url_count
FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY event_time // 10000
"""

HOT_URLS_SQL = f"""
WITH g AS (SELECT url, (event_time // 300000) * 300000 AS b FROM ({ACCESS_LOG_PARSE_SQL}) WHERE type = 'get'),
c AS (SELECT b + 3600000 - k * 300000 AS window_end, url, count(*) AS requests FROM g, range(0, 12) AS t(k) GROUP BY 1, 2),
r AS (SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY requests DESC, url) AS INTEGER) AS rank,
             url, requests FROM c)
SELECT * FROM r WHERE rank <= 4
"""

ACCESS_LOG_HOURLY_PV_UV_SQL = f"""
SELECT strftime(make_timestamp(event_time * 1000), '%Y-%m-%d %H:00') AS dt, count(*) AS pv, count(DISTINCT ip) AS uv
FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY 1
"""

TOP_IPS_HOURLY_SQL = f"""
WITH c AS (SELECT make_timestamp((event_time // 3600000) * 3600000000) AS hour_start, ip, count(*) AS requests
           FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY 1, 2),
r AS (SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY requests DESC, ip) AS INTEGER) AS rank,
             ip, requests FROM c)
SELECT * FROM r WHERE rank <= 4
"""

SEARCH_SUCCESS_SQL = f"""
WITH g AS (SELECT ip, event_time, url FROM ({ACCESS_LOG_PARSE_SQL}) WHERE type = 'get'),
s AS (SELECT ip, event_time, list_filter(string_split(url[9:], '&'), lambda p: starts_with(p, 'q=') AND length(p) > 2)[1][3:] AS term
      FROM g WHERE starts_with(url, '/search?')),
i AS (SELECT DISTINCT ip, event_time FROM g WHERE starts_with(url, '/item/')),
r AS (SELECT term, s.ip, i.event_time - s.event_time <= 1800000 AS led FROM s ASOF LEFT JOIN i ON s.ip = i.ip AND s.event_time <= i.event_time)
SELECT term, count(*) AS searches, count(DISTINCT ip) AS clients, count(*) FILTER (led) AS led_to_item
FROM r WHERE term IS NOT NULL GROUP BY term
"""
