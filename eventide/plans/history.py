"""One clean behaviour history from the database export and the message topic.

The other shop reports can read it in place of either source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.functions.behavior_json import BEHAVIOR_FIELDS
from eventide.functions.text import WHITE_SPACE
from eventide.plans.messages import KAFKA_JSON_DECODE_SQL, decode, quarantine
from eventide.sources.tables import read_table

BEHAVIORS = ("pv", "cart", "fav", "buy")
OUTER_SPACE = rf"\A{WHITE_SPACE}|(?<!{WHITE_SPACE[:-1]}){WHITE_SPACE}\z"


def _clean_behavior() -> Column:
    return F.lower(F.regexp_replace("behavior", OUTER_SPACE, ""))


def _known() -> Column:
    return F.coalesce(_clean_behavior().isin(*BEHAVIORS), F.lit(False))


def all_records(export: DataFrame, decoded: DataFrame) -> DataFrame:
    """Records of both sources as they came, with ``in_topic`` for those of the topic."""
    return (export.select(*BEHAVIOR_FIELDS, F.lit(False).alias("in_topic"))
            .unionByName(decoded.select(*BEHAVIOR_FIELDS, F.lit(True).alias("in_topic"))))


def unknown_behavior(records: DataFrame) -> DataFrame:
    """Records whose behaviour is none of the four known ones, with their original values."""
    return records.where(~_known())


def behavior_history(records: DataFrame) -> DataFrame:
    """Each action once, with the sources that it is in.

    A missing category becomes the one that most records of the item have, or
    the smallest of several such. Records are made distinct before the join, so
    an item with a large part of all rows sends few of them.
    """
    flags = [F.max("in_export").alias("in_export"), F.max("in_topic").alias("in_topic")]
    votes = records.where("category_id IS NOT NULL").groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    usual = votes.groupBy("item_id").agg(F.max_by("category_id", F.struct("n", -F.col("category_id").cast("long"))).alias("usual"))
    actions = (records.where(_known()).withColumn("behavior", _clean_behavior()).withColumn("in_export", ~F.col("in_topic"))
               .groupBy(*BEHAVIOR_FIELDS).agg(*flags))
    filled = actions.where("category_id IS NULL").join(usual, "item_id", "left").withColumn("category_id", F.col("usual")).drop("usual")
    return actions.where("category_id IS NOT NULL").unionByName(filled).groupBy(*BEHAVIOR_FIELDS).agg(*flags)


def _write_days(rows: DataFrame, seconds: Column, path: str) -> None:
    """Write ``rows`` by UTC day, in place of what the table had for these days. Large days get several files."""
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))
    (rows.withColumn("day", day).hint("rebalance", F.col("day")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def write_behavior_history(export: DataFrame, messages: DataFrame, folder: str) -> None:
    """Write ``history``, ``unknown_behavior`` and ``rejected_messages`` under ``folder``, each by UTC day.

    A second run over the same input leaves the tables as they are.
    """
    records = all_records(export, decode(messages))
    _write_days(behavior_history(records), F.col("ts"), f"{folder}/history")
    _write_days(unknown_behavior(records), F.col("ts"), f"{folder}/unknown_behavior")
    _write_days(quarantine(messages), F.unix_seconds("timestamp"), f"{folder}/rejected_messages")


def behavior_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of both tables under ``base_dir``."""
    return behavior_history(all_records(read_table(spark, base_dir, "user_behavior"), decode(read_table(spark, base_dir, "behavior_messages"))))


# Reference SQL (DuckDB dialect) over views named user_behavior and behavior_messages.
BEHAVIOR_HISTORY_SQL = f"""
WITH r AS (SELECT user_id, item_id, category_id, behavior, ts, true AS e FROM user_behavior
           UNION ALL SELECT user_id, item_id, category_id, behavior, ts, false FROM ({KAFKA_JSON_DECODE_SQL})),
u AS (SELECT item_id, category_id AS usual FROM r WHERE category_id IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category_id) = 1),
c AS (SELECT user_id, item_id, coalesce(category_id, usual) AS category_id, lower(trim(behavior, E' \\t\\n\\r\\f\\x0B')) AS behavior, ts, e
      FROM r LEFT JOIN u USING (item_id))
SELECT user_id, item_id, category_id, behavior, ts, bool_or(e) AS in_export, bool_or(NOT e) AS in_topic
FROM c WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY ALL
"""
