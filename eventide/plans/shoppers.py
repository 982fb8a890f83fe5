"""Jobs over each shopper's behaviour: visits, view runs, funnels, joint purchases, suggestions and returning users.

A heavy account may hold a large part of all rows. Orders within a user are
therefore found in blocks of time (see ``operators.arrival``) and joined up at
the block borders, so that no task holds all rows of a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventide.operators.arrival import running_aggregate, save_for_reuse
from eventide.operators.ranking import top_n_per_group
from eventide.sources.tables import read_table

DAY_SECONDS = 86_400
SESSION_GAP = 1_800
#: A basket is paired in parts of about so many items.
BASKET_PART = 500


def _day(ts: str) -> Column:
    return F.floor(F.col(ts) / F.lit(DAY_SECONDS))


def user_sessions(behavior: DataFrame, gap: int = SESSION_GAP, block_seconds: int = DAY_SECONDS) -> DataFrame:
    """Visits of each user, which end after ``gap`` idle seconds, with what was done in each.

    Equal rows are counted first. A row begins a visit if the largest earlier
    time lies ``gap`` seconds back; its visit is the last one begun up to it.
    """
    count = lambda value: F.count_if(F.coalesce(F.col("behavior") == value, F.lit(False)))
    counts = ["events", "views", "carts", "favs", "buys"]
    rows = behavior.groupBy("user_id", "ts", "item_id").agg(
        F.count(F.lit(1)).alias("events"), *[count(value).alias(name) for name, value in zip(counts[1:], ("pv", "cart", "fav", "buy"))])
    block = F.floor(F.col("ts") / F.lit(block_seconds))
    order = ["ts", "item_id"]
    rows = running_aggregate(rows, "ts", "_before", block, order, keys=["user_id"], how="max", materialize=True)
    begins = F.col("_before").isNull() | (F.col("ts") - F.col("_before") >= F.lit(gap))
    rows = running_aggregate(rows.withColumn("_begin", F.when(begins, F.col("ts"))), "_begin", "session_start", block, order,
                             keys=["user_id"], how="max", inclusive=True, materialize=True)
    # One row for each item of a visit first, so that a long visit is counted in parts.
    items = rows.groupBy("user_id", "session_start", "item_id").agg(F.max("ts").alias("last"), *[F.sum(c).alias(c) for c in counts])
    return items.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"), F.count(F.lit(1)).alias("items"),
        *[F.sum(c).alias(c) for c in counts[1:]])


def longest_view_run(behavior: DataFrame, block_seconds: int = DAY_SECONDS) -> DataFrame:
    """Each user's longest run of views without a purchase in between; the earliest of equally long ones.

    All views after the same last purchase are one run. A view in the second of
    a purchase still belongs to the run which that purchase ends.
    """
    known = behavior.where(F.col("behavior").isin("pv", "buy"))
    rows = known.groupBy("user_id", "ts", (F.col("behavior") == "buy").cast("int").alias("bought")).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.withColumn("purchase", F.when(F.col("bought") == 1, F.col("ts")))
    runs = running_aggregate(rows, "purchase", "after", F.floor(F.col("ts") / F.lit(block_seconds)), ["ts", "bought"],
                             keys=["user_id"], how="max", materialize=True)
    runs = runs.groupBy("user_id", "after").agg(
        F.sum(F.when(F.col("bought") == 0, F.col("n"))).alias("views"), F.min(F.when(F.col("bought") == 0, F.col("ts"))).alias("run_start"),
        F.max(F.when(F.col("bought") == 0, F.col("ts"))).alias("run_end"), F.max("purchase").alias("purchase"))
    best = runs.groupBy("user_id").agg(
        F.max(F.when(F.col("views").isNotNull(), F.struct("views", (-F.col("run_start")).alias("_first"), "run_start", "run_end"))).alias("run"),
        F.max("purchase").alias("_purchase"))
    return best.where(F.col("run").isNotNull()).select(
        "user_id", "run.views", "run.run_start", "run.run_end", F.coalesce(F.col("_purchase") >= F.col("run.run_end"), F.lit(False)).alias("bought"))


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """For each UTC day, how many user and item pairs were first viewed, and of these then saved, and then bought."""
    pair = ["user_id", "item_id"]
    when = lambda *values: F.when(F.col("behavior").isin(*values), F.col("ts"))
    known = behavior.where(F.col("behavior").isin("pv", "cart", "fav", "buy"))
    pairs = known.groupBy(*pair).agg(F.min(when("pv")).alias("viewed_at"), F.max(when("buy")).alias("last_buy")).where("viewed_at IS NOT NULL")
    saves = (known.where(F.col("behavior").isin("cart", "fav")).select(*pair, "ts").join(pairs.select(*pair, "viewed_at"), pair)
             .where("ts >= viewed_at").groupBy(*pair).agg(F.min("ts").alias("saved_at")))
    return pairs.join(saves, pair, "left").groupBy(
        F.date_format(F.date_from_unix_date(_day("viewed_at").cast("int")), "yyyy-MM-dd").alias("dt")).agg(
        F.count(F.lit(1)).alias("viewed"), F.count("saved_at").alias("saved"), F.count_if(F.col("last_buy") >= F.col("saved_at")).alias("bought"))


def bought_together(behavior: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """Pairs of items that a user bought on the same UTC day: how often, and in which share of the first item's baskets.

    A large basket is cut in parts by item, and each part meets the whole
    basket in a task of its own. Each pair is counted once and then mirrored.
    """
    basket = ["user_id", "day"]
    items = save_for_reuse(behavior.where(F.col("behavior") == "buy").select("user_id", _day("ts").alias("day"), "item_id").distinct())
    parts = items.groupBy(*basket).agg(F.ceil(F.count(F.lit(1)) / F.lit(basket_part)).cast("int").alias("parts"))
    sized = items.join(parts, basket)
    left = sized.select(*basket, F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int").alias("part"), F.col("item_id").alias("a"))
    right = sized.select(*basket, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item_id").alias("b"))
    pairs = left.join(right, [*basket, "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_item_id"), "baskets"),
                                         F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_item_id"), "baskets"))))
    held = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("held"))
    return both.join(held, "item_id").select("item_id", "other_item_id", "baskets", (F.col("baskets") / F.col("held")).alias("confidence"))


def purchase_suggestions(behavior: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` items for each buyer that buyers of the same items took along, the most reliable pairs first.

    Of the items bought with one that a user owns, at most as many are owned as
    the user owns in all. So only the first ``n`` and that many more can be
    suggested, and a much-bought item's long list meets few of its buyers.
    Lists are joined by level, the number of binary digits of a place.
    """
    level = lambda place: F.length(F.bin(place))
    owned = save_for_reuse(behavior.where(F.col("behavior") == "buy").select("user_id", "item_id").distinct())
    sizes = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("owned"))
    wanted = owned.join(sizes, "user_id").select("user_id", "item_id", F.explode(F.sequence(F.lit(1), level(F.col("owned") + n))).alias("level"))
    by_confidence = Window.partitionBy("item_id").orderBy(F.col("confidence").desc(), "other_item_id")
    lists = bought_together(behavior).withColumn("level", level(F.row_number().over(by_confidence).cast("long")))
    found = wanted.join(lists, ["item_id", "level"]).groupBy("user_id", F.col("other_item_id").alias("suggested")).agg(
        F.max(F.struct("confidence", (-F.col("item_id")).alias("_first"), "item_id")).alias("best"))
    new = found.join(owned.withColumnRenamed("item_id", "suggested"), ["user_id", "suggested"], "left_anti")
    return top_n_per_group(new, ["user_id"], [F.col("best.confidence").desc(), F.col("suggested")], n).select(
        "user_id", "rank", F.col("suggested").alias("item_id"), F.col("best.confidence").alias("score"), F.col("best.item_id").alias("because_item_id"))


def user_retention(behavior: DataFrame) -> DataFrame:
    """How many of the users who first came on a UTC day came on each later day, and their share.

    Rows are reduced to a user's days first; no window holds more than one row for each day.
    """
    days = behavior.select("user_id", _day("ts").cast("int").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    users = days.withColumn("first", first).groupBy("first", "day").agg(F.count(F.lit(1)).alias("users"))
    # All users of a cohort came on its first day, so that day has the most.
    cohort = F.max("users").over(Window.partitionBy("first"))
    return users.select(F.date_format(F.date_from_unix_date("first"), "yyyy-MM-dd").alias("cohort"),
                        (F.col("day") - F.col("first")).alias("day_number"), "users", (F.col("users") / cohort).alias("share"))


def user_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_sessions(read_table(spark, base_dir, "user_behavior"))


def longest_view_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return longest_view_run(read_table(spark, base_dir, "user_behavior"))


def purchase_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_funnel(read_table(spark, base_dir, "user_behavior"))


def bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bought_together(read_table(spark, base_dir, "user_behavior"))


def purchase_suggestions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_suggestions(read_table(spark, base_dir, "user_behavior"))


def user_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_retention(read_table(spark, base_dir, "user_behavior"))


# Reference SQL (DuckDB dialect) over a view named user_behavior.

USER_SESSIONS_SQL = f"""
WITH m AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < {SESSION_GAP} THEN 0 ELSE 1 END AS opens
           FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM m)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(DISTINCT item_id) AS items,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
FROM s GROUP BY user_id, visit
"""

LONGEST_VIEW_RUN_SQL = """
WITH b AS (SELECT DISTINCT user_id, ts FROM user_behavior WHERE behavior = 'buy'),
v AS (SELECT user_id, ts, (SELECT count(*) FROM b WHERE b.user_id = u.user_id AND b.ts < u.ts) AS run
      FROM user_behavior u WHERE behavior = 'pv'),
r AS (SELECT user_id, run, count(*) AS views, min(ts) AS run_start, max(ts) AS run_end FROM v GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY views DESC, run_start) AS place FROM r)
SELECT user_id, views, run_start, run_end,
       EXISTS (SELECT 1 FROM b WHERE b.user_id = k.user_id AND b.ts >= k.run_end) AS bought
FROM k WHERE place = 1
"""

PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT user_id, item_id, min(ts) AS v FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
s AS (SELECT user_id, item_id, v, min(ts) AS s FROM v LEFT JOIN
      (SELECT user_id, item_id, ts FROM user_behavior WHERE behavior IN ('cart', 'fav')) c USING (user_id, item_id)
      WHERE ts >= v GROUP BY ALL),
b AS (SELECT DISTINCT user_id, item_id FROM s JOIN
      (SELECT user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy') c USING (user_id, item_id) WHERE ts >= s)
SELECT strftime(make_timestamp(v.v * 1000000), '%Y-%m-%d') AS dt, count(*) AS viewed, count(s.s) AS saved, count(b.user_id) AS bought
FROM v LEFT JOIN s USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY 1
"""

BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT user_id, ts // 86400 AS day, item_id FROM user_behavior WHERE behavior = 'buy'),
n AS (SELECT item_id, count(*) AS n FROM i GROUP BY 1)
SELECT a.item_id, b.item_id AS other_item_id, count(*) AS baskets, count(*) / any_value(n.n) AS confidence
FROM i a JOIN i b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id JOIN n ON n.item_id = a.item_id
GROUP BY 1, 2
"""

PURCHASE_SUGGESTIONS_SQL = f"""
WITH o AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
s AS (SELECT o.user_id, p.other_item_id AS item_id, max(p.confidence) AS score, arg_min(p.item_id, (-p.confidence, p.item_id)) AS because_item_id
      FROM o JOIN ({BOUGHT_TOGETHER_SQL}) p USING (item_id) ANTI JOIN o AS x ON x.user_id = o.user_id AND x.item_id = p.other_item_id GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank, item_id, score, because_item_id
FROM s QUALIFY rank <= 10
"""

USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, ts // 86400 AS day FROM user_behavior),
f AS (SELECT user_id, min(day) AS first FROM d GROUP BY 1),
n AS (SELECT first, count(*) AS n FROM f GROUP BY 1)
SELECT strftime(make_timestamp(first * 86400000000), '%Y-%m-%d') AS cohort, CAST(day - first AS INTEGER) AS day_number,
       count(*) AS users, count(*) / any_value(n) AS share
FROM d JOIN f USING (user_id) JOIN n USING (first) GROUP BY first, day
"""
