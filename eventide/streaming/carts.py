"""Lists items that were put in a cart and not bought in time, while the stream goes on.

A cart is listed once its wait is over by the largest event time so far. A
purchase that arrives late withdraws a cart already listed, however late it is.

Carts and purchases are kept in a table partitioned by day. Each micro-batch
reads only the days that its own rows and the newly finished waits can touch,
and writes what it lists and withdraws under its batch id. A replayed
micro-batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.functions.behavior_json import decode_behavior
from eventide.sinks.files import batch_before, partition_values, read_batches, write_batch
from eventide.streaming._run import start

WAIT_SECONDS = 86_400
DAY_SECONDS = 86_400
CART = ["user_id", "item_id", "ts"]


def _abandoned(events: DataFrame, since: int, latest: int | None, wait: int) -> DataFrame:
    """Carts from ``since`` on whose wait was over at ``latest`` without a purchase."""
    if latest is None:
        return events.select(*CART).limit(0)
    # The first purchase at or after each row's time.
    later = Window.partitionBy("user_id", "item_id").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, 0)
    bought = F.min(F.when(F.col("behavior") == "buy", F.col("ts"))).over(later)
    return (events.withColumn("bought", bought).where(F.col("behavior") == "cart")
            .where((F.col("ts") >= F.lit(since)) & (F.col("ts") <= F.lit(latest - wait)))
            .where(F.col("bought").isNull() | (F.col("bought") - F.col("ts") > F.lit(wait))).select(*CART).distinct())


def land_carts(messages: DataFrame, batch_id: int, target: str, wait: int = WAIT_SECONDS) -> None:
    """Write what one micro-batch of decoded messages lists (``change`` 1) and withdraws (-1)."""
    spark = messages.sparkSession
    events = messages.select(*CART, "behavior").persist()
    relevant = F.col("behavior").isin("cart", "buy")
    latest, first = events.agg(F.max("ts"), F.min(F.when(relevant, F.col("ts")))).first()
    seen = batch_before(spark, f"{target}/seen", batch_id)
    before = None if seen is None else seen.first()["latest"]
    latest = max((t for t in (latest, before) if t is not None), default=None)
    kept = f"{target}/events"
    (events.where(relevant).distinct().withColumns({"day": F.floor(F.col("ts") / F.lit(DAY_SECONDS)), "batch_id": F.lit(batch_id)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(kept))
    since = min((t - wait for t in (first, before) if t is not None), default=0)
    days = [day for day in partition_values(spark, kept, "day") if day >= since // DAY_SECONDS]
    if days:
        history = spark.read.option("basePath", kept).parquet(*[f"{kept}/day={day}" for day in days]).where(F.col("batch_id") <= batch_id)
        was = _abandoned(history.where(F.col("batch_id") < batch_id), since, before, wait).withColumn("was", F.lit(1))
        now = _abandoned(history, since, latest, wait).withColumn("now", F.lit(1))
        change = F.coalesce("now", F.lit(0)) - F.coalesce("was", F.lit(0))
        changes = now.join(was, CART, "full").withColumn("change", change).where("change != 0").select(*CART, "change")
    else:
        changes = spark.createDataFrame([], "user_id long, item_id long, ts long, change int")
    write_batch(changes, f"{target}/changes", batch_id)
    write_batch(spark.createDataFrame([(latest,)], "latest long"), f"{target}/seen", batch_id)
    events.unpersist()


def start_abandoned_carts(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str, wait: int = WAIT_SECONDS,
                          trigger_seconds: float | None = None, available_now: bool = False):
    """List abandoned carts from a stream of behaviour messages into ``target``."""
    decoded = decode_behavior(messages).where("_ok").select(*CART, "behavior")
    return start(decoded.writeStream.foreachBatch(lambda df, batch_id: land_carts(df, batch_id, target, wait)),
                 checkpoint, trigger_seconds, available_now)


def listed_carts(spark: SparkSession, target: str) -> DataFrame:
    """Carts listed and not withdrawn so far: ``user_id, item_id, cart_ts``."""
    changes = read_batches(spark, f"{target}/changes").groupBy(*CART).agg(F.sum("change").alias("listed"))
    return changes.where("listed > 0").select("user_id", "item_id", F.col("ts").alias("cart_ts"))
