"""Jobs over Kafka-shaped behaviour messages.

A message frame has Spark's Kafka source columns: topic, partition, offset,
timestamp, key, value. Rows with the same (topic, partition, offset) are copies
of one message delivered more than once.

Decoding is a narrow, map-side step; deduplication by position then shuffles
only the narrow decoded columns instead of the raw payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.behavior_json import (BEHAVIOR_FIELDS, decode_behavior, encode_behavior_exact,
                                              encode_camel_json, encode_snake_json)
from eventide.operators.arrival import max_before, running_aggregate
from eventide.operators.dedup import POSITION, one_per_position
from eventide.operators.lateness import counted_window_counts, is_late
from eventide.operators.ranking import top_n_per_group
from eventide.sources.tables import read_table

SOURCE_TOPIC = "behavior_events"
COPY_TOPIC = "behavior_events_copy"
HOUR_MS = 3_600_000
FIVE_MIN_MS = 300_000


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_messages")


def raw_strings(messages: DataFrame) -> DataFrame:
    """One row per position: timestamp and value as text (invalid UTF-8 replaced by U+FFFD)."""
    text = F.make_valid_utf8(F.col("value").cast("string"))
    return one_per_position(messages.select(*POSITION, "timestamp", text.alias("value")))


def replay_dedup(messages: DataFrame) -> DataFrame:
    """One row per position with all six columns unchanged."""
    return one_per_position(messages)


def decoded_with_status(messages: DataFrame) -> DataFrame:
    """One row per position: position, timestamp, ``_ok`` and the decoded fields."""
    decoded = decode_behavior(messages)
    return one_per_position(decoded.select(*POSITION, "timestamp", "_ok", *BEHAVIOR_FIELDS))


def decode(messages: DataFrame) -> DataFrame:
    """Accepted messages as a typed table keyed by position."""
    return decoded_with_status(messages).where("_ok").select(*POSITION, "timestamp", *BEHAVIOR_FIELDS)


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages: position, broker timestamp and raw value bytes."""
    decoded = decode_behavior(messages)
    return one_per_position(decoded.where(~F.col("_ok")).select(*POSITION, "timestamp", "value"))


def topic_copy(decoded: DataFrame, sink_topic: str = COPY_TOPIC) -> DataFrame:
    """Records to publish: camelCase JSON values carrying the source timestamp and position."""
    return decoded.select(
        F.lit(sink_topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
        encode_camel_json().cast("binary").alias("value"), "timestamp",
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def partitioned_copy(decoded: DataFrame, partition_of=None) -> DataFrame:
    """Records for '<topic>_sink': snake_case JSON, partition chosen by ``partition_of`` (default 0)."""
    part = partition_of if partition_of is not None else F.lit(0)
    return decoded.select(
        F.concat(F.col("topic"), F.lit("_sink")).alias("topic"), part.cast("int").alias("partition"),
        F.lit(None).cast("binary").alias("key"), encode_snake_json(decoded).cast("binary").alias("value"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def publish_records(behavior: DataFrame, topic: str = SOURCE_TOPIC) -> DataFrame:
    """One snake_case JSON record per behaviour row, fields in fixed order."""
    return behavior.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                           encode_behavior_exact().cast("binary").alias("value"))


def user_sum_by_type(decoded: DataFrame) -> DataFrame:
    """Per behavior: exact sum of user_id (DECIMAL(38,0), no overflow) and message count."""
    return decoded.groupBy("behavior").agg(
        F.sum(F.col("user_id").cast("decimal(38,0)")).cast("decimal(38,0)").alias("user_id_sum"),
        F.count(F.lit(1)).alias("messages"))


def even_users(decoded: DataFrame) -> DataFrame:
    """Messages of even user ids with ts rescaled to milliseconds."""
    return decoded.where(F.pmod(F.col("user_id"), F.lit(2)) == 0).select(
        *POSITION, *[c for c in BEHAVIOR_FIELDS if c != "ts"],
        F.try_multiply(F.col("ts"), F.lit(1000)).alias("ts_ms"))


# ---------------------------------------------------------------------------
# Hot items over the message stream, evaluated exactly per message.

def _arrival_marked(decoded: DataFrame) -> DataFrame:
    """Add t (event ms) and ``max_seen``: the largest t among messages that arrived earlier.

    Arrival order is (timestamp, partition, offset); blocks are whole seconds of
    broker time.
    """
    d = decoded.withColumn("t", F.try_multiply(F.col("ts"), F.lit(1000)))
    block = F.floor(F.unix_millis("timestamp") / F.lit(1000))
    return max_before(d, "t", "max_seen", block, ["timestamp", "partition", "offset"])


def hot_items_stream_final(decoded: DataFrame, n: int = 4, size_ms: int = HOUR_MS,
                           slide_ms: int = FIVE_MIN_MS) -> DataFrame:
    """Final rankings of the continuous hot-items job, with event time assumed ascending.

    A pv message counts in each of its windows whose end is after the largest
    event time seen before it; the rest of its windows had already closed.
    """
    marked = _arrival_marked(decoded).where(F.col("behavior") == "pv")
    counts = counted_window_counts(marked, ["item_id"], "t", "max_seen", size_ms, slide_ms, 1,
                                   count_col="view_count")
    ranked = top_n_per_group(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id")], n)
    return ranked.select("window_end", "rank", "item_id", "view_count")


def hot_items_late_messages(decoded: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = FIVE_MIN_MS) -> DataFrame:
    """pv messages whose every window had closed when they arrived, with their lag."""
    marked = _arrival_marked(decoded).where(F.col("behavior") == "pv")
    late = marked.where(is_late(F.col("t"), F.col("max_seen"), size_ms, slide_ms, 1))
    return late.select(*POSITION, "user_id", "item_id", "ts", (F.col("max_seen") - F.col("t")).alias("lag_ms"))


def watermark_delay_profile(decoded: DataFrame, block: int = 4096) -> DataFrame:
    """How many messages trail the largest event time before them by each number of seconds, and how many by more.

    Messages are counted by lag first. The counts of greater lags are added up in blocks of ``block`` seconds.
    """
    lag = F.floor((F.col("max_seen") - F.col("t")) / F.lit(1000))
    lags = (_arrival_marked(decoded).groupBy(F.greatest(F.coalesce(lag, F.lit(0)), F.lit(0)).alias("delay_s"))
            .agg(F.count(F.lit(1)).alias("messages")).withColumn("_from_last", -F.col("delay_s")))
    behind = running_aggregate(lags, "messages", "left_behind", F.floor(F.col("_from_last") / F.lit(block)), ["_from_last"],
                               how="sum", materialize=True)
    return behind.select("delay_s", "messages", F.coalesce("left_behind", F.lit(0)).cast("long").alias("left_behind"))


# ---------------------------------------------------------------------------
# (spark, base_dir) forms.

def watermark_delay_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return watermark_delay_profile(decode(_messages(spark, base_dir)))


def kafka_raw_strings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_strings(_messages(spark, base_dir))


def kafka_replay_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_dedup(_messages(spark, base_dir))


def kafka_json_decode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode(_messages(spark, base_dir))


def kafka_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine(_messages(spark, base_dir))


def kafka_topic_copy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_copy(decode(_messages(spark, base_dir)))


def kafka_partitioned_copy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return partitioned_copy(decode(_messages(spark, base_dir)))


def publish_behavior_to_topic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_records(read_table(spark, base_dir, "user_behavior"))


def behavior_user_sum_by_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_sum_by_type(decode(_messages(spark, base_dir)))


def kafka_even_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return even_users(decode(_messages(spark, base_dir)))


def hot_items_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_stream_final(decode(_messages(spark, base_dir)))


def hot_items_late_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_late_messages(decode(_messages(spark, base_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named after the raw tables.

def _int_field_sql(snake: str, camel: str | None, target: str) -> str:
    def one(name):
        p = f"'$.\"{name}\"'"
        return (f"CASE WHEN json_type(txt, {p}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(txt, {p}) AS {target}) "
                f"WHEN json_type(txt, {p}) = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, {p}), '-?[0-9]+') "
                f"THEN TRY_CAST(json_extract_string(txt, {p}) AS {target}) END")
    if camel is None:
        return one(snake)
    return f"CASE WHEN json_type(txt, '$.\"{snake}\"') IS NOT NULL THEN {one(snake)} ELSE {one(camel)} END"


def _present_sql(snake: str, camel: str) -> str:
    return f"coalesce(json_type(txt, '$.\"{snake}\"'), json_type(txt, '$.\"{camel}\"'))"


MESSAGES_DECODED_STATUS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, value FROM behavior_messages),
s AS (SELECT *, TRY(decode(value)) AS raw FROM d),
j AS (SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS txt FROM s),
f AS (SELECT topic, partition, "offset", timestamp, value, txt,
        {_int_field_sql('user_id', 'userId', 'BIGINT')} AS user_id,
        {_int_field_sql('item_id', 'itemId', 'BIGINT')} AS item_id,
        {_present_sql('category_id', 'categoryId')} AS cat_type,
        {_int_field_sql('category_id', 'categoryId', 'INTEGER')} AS category_id,
        CASE WHEN json_type(txt, '$."behavior"') = 'VARCHAR' THEN json_extract_string(txt, '$."behavior"') END AS behavior,
        {_int_field_sql('ts', None, 'BIGINT')} AS ts
      FROM j)
SELECT topic, partition, "offset", timestamp, value, user_id, item_id, category_id, behavior, ts,
       (txt IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL
        AND (cat_type IS NULL OR cat_type = 'NULL' OR category_id IS NOT NULL)) AS ok
FROM f
"""

KAFKA_JSON_DECODE_SQL = f"""
SELECT topic, partition, "offset", timestamp, user_id, item_id, category_id, behavior, ts
FROM ({MESSAGES_DECODED_STATUS_SQL}) WHERE ok
"""

KAFKA_QUARANTINE_SQL = f"""
SELECT topic, partition, "offset", timestamp, value FROM ({MESSAGES_DECODED_STATUS_SQL}) WHERE NOT ok
"""

KAFKA_REPLAY_DEDUP_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") * FROM behavior_messages
"""

BEHAVIOR_USER_SUM_BY_TYPE_SQL = f"""
SELECT behavior, CAST(sum(user_id) AS DECIMAL(38, 0)) AS user_id_sum, count(*) AS messages
FROM ({KAFKA_JSON_DECODE_SQL}) GROUP BY behavior
"""

KAFKA_EVEN_USERS_SQL = f"""
SELECT topic, partition, "offset", user_id, item_id, category_id, behavior, ts * 1000 AS ts_ms
FROM ({KAFKA_JSON_DECODE_SQL}) WHERE user_id % 2 = 0
"""

_MARKED_SQL = f"""
SELECT *, ts * 1000 AS t,
       max(ts * 1000) OVER (ORDER BY timestamp, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
FROM ({KAFKA_JSON_DECODE_SQL})
"""

HOT_ITEMS_STREAM_SQL = f"""
WITH x AS (SELECT item_id, (t // 300000) * 300000 + 3600000 - k * 300000 AS window_end, m
           FROM ({_MARKED_SQL}), range(0, 12) AS r(k) WHERE behavior = 'pv'),
c AS (SELECT window_end, item_id, count(*) AS view_count FROM x WHERE m IS NULL OR window_end > m GROUP BY 1, 2),
r AS (SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
             item_id, view_count FROM c)
SELECT * FROM r WHERE rank <= 4
"""

HOT_ITEMS_LATE_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", user_id, item_id, ts, m - t AS lag_ms
FROM ({_MARKED_SQL}) WHERE behavior = 'pv' AND (t // 300000) * 300000 + 3600000 <= m
"""

WATERMARK_DELAY_PROFILE_SQL = f"""
WITH l AS (SELECT greatest(coalesce((m - t) // 1000, 0), 0) AS delay_s, count(*) AS messages FROM ({_MARKED_SQL}) GROUP BY 1)
SELECT delay_s, messages, CAST(coalesce(sum(messages) OVER (ORDER BY delay_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
FROM l
"""

KAFKA_RAW_STRINGS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, decode(value) AS value
FROM behavior_messages
"""

# Exact record text: fields in fixed order, no spaces, null category or behaviour left out.
PUBLISH_BEHAVIOR_TO_TOPIC_SQL = """
SELECT 'behavior_events' AS topic, NULL::BLOB AS key,
       encode('{"user_id":' || user_id || ',"item_id":' || item_id ||
              CASE WHEN category_id IS NULL THEN '' ELSE ',"category_id":' || category_id END ||
              CASE WHEN behavior IS NULL THEN '' ELSE ',"behavior":' || to_json(behavior) END ||
              ',"ts":' || ts || '}') AS value
FROM user_behavior
"""
