"""How likely each user is to buy on a coming day, to choose whom to send an offer."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.sources.tables import read_table

DAY_SECONDS = 86_400
#: The model learns from so many days before the one to be scored.
LEARNED_DAYS = 7
HABITS = ["visits", "purchases", "saved", "recent"]


def _habits(history: DataFrame, day: int, first_day: int) -> DataFrame:
    """For each learned day and for ``day`` itself, what every user known by then had done, and whether they ``bought``.

    A user's days are counted once; each count then serves all later days.
    """
    count = lambda *values: F.count_if(F.coalesce(F.col("behavior").isin(*values), F.lit(False)))
    days = history.groupBy("user_id", F.floor(F.col("ts") / F.lit(DAY_SECONDS)).alias("on")).agg(
        F.count(F.lit(1)).alias("visits"), count("buy").alias("purchases"), count("cart", "fav").alias("saved"))
    start = F.greatest(F.col("on"), F.lit(max(day - LEARNED_DAYS, first_day + 1)))
    each = days.withColumn("day", F.explode(F.sequence(start, F.lit(day).cast("long"))))
    before = F.col("on") < F.col("day")
    # Daily means, so that days with longer histories compare with the others.
    mean = lambda name: F.log1p(F.sum(F.when(before, F.col(name)).otherwise(0)) / (F.col("day") - F.lit(first_day))).alias(name)
    return each.groupBy("user_id", "day").agg(
        F.count_if(before).alias("known"), mean("visits"), mean("purchases"), mean("saved"),
        F.log1p(F.sum(F.when(F.col("on") == F.col("day") - 1, F.col("visits")).otherwise(0))).alias("recent"),
        F.max((~before & (F.col("purchases") > 0)).cast("double")).alias("bought")).where("known > 0").drop("known")


def buyer_scores(behavior: DataFrame, day: datetime.date) -> DataFrame:
    """``user_id`` and ``score``, the probability that the user buys on the UTC day ``day``, for all users seen before it.

    A logistic regression learns from up to seven days before ``day`` how
    habits up to then led to purchases. Without two days of history there is
    nothing to learn from: the score is then the share of users who bought.
    """
    number = (day - datetime.date(1970, 1, 1)).days
    history = behavior.where(F.col("ts") < number * DAY_SECONDS)
    first_day = history.agg(F.floor(F.min("ts") / F.lit(DAY_SECONDS))).first()[0]
    if first_day is None:
        return history.select("user_id", F.lit(0.0).alias("score"))
    if first_day == number - 1:
        users = history.groupBy("user_id").agg(F.max(F.coalesce(F.col("behavior") == "buy", F.lit(False)).cast("double")).alias("bought"))
        return users.join(F.broadcast(users.agg(F.avg("bought").alias("score")))).select("user_id", "score")
    habits = VectorAssembler(inputCols=HABITS, outputCol="habits").transform(_habits(history, number, first_day))
    model = LogisticRegression(featuresCol="habits", labelCol="bought", regParam=0.001).fit(habits.where(F.col("day") < number))
    scored = model.transform(habits.where(F.col("day") == number))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"))


def buyer_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores for 8 March 2026."""
    return buyer_scores(read_table(spark, base_dir, "user_behavior"), datetime.date(2026, 3, 8))
