"""Suggestions, search success, the merged history and buyer scores, on small made-up rows and the given tables."""

import datetime
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from eventide.plans import access_log, buyers, history, shoppers
from eventide.sources.tables import read_table

from .conftest import data_root

BEHAVIOR = "user_id long, item_id long, category_id int, behavior string, ts long"
MESSAGE = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def test_suggestions_leave_out_owned_items_beyond_the_limit(spark):
    """User 1 owns the best partners of item 0, so the suggestions lie further down its list."""
    rows = [(1, item, 0, "buy", item * 86_400) for item in range(6)]
    rows += [(user, item, 0, "buy", 0) for user in range(2, 9) for item in range(user + 2)]
    got = shoppers.purchase_suggestions(spark.createDataFrame(rows * 2, BEHAVIOR), n=2).where("user_id = 1").orderBy("rank").collect()
    days = {(user, ts) for user, _, _, _, ts in rows}
    baskets = [{i for u, i, _, _, t in rows if (u, t) == day} for day in days]
    owned, best = {i for u, i, *_ in rows if u == 1}, {}
    for item in sorted(owned):
        held = [basket for basket in baskets if item in basket]
        for other, n in Counter(i for basket in held for i in basket - owned).items():
            best[other] = max(best.get(other, (0, 0)), (n / len(held), -item))
    expected = sorted(best, key=lambda item: (-best[item][0], item))[:2]
    assert [(r.item_id, r.score, r.because_item_id) for r in got] == [(item, best[item][0], -best[item][1]) for item in expected]


def test_search_success_with_tiny_blocks(spark):
    rng = random.Random(3)
    urls = ["/search?q=a", "/search?x=1&q=&q=b&q=a", "/search?q=", "/search", "/item/7", "/item/8", "/cart"]
    rows = [(rng.choice("xyz"), rng.randrange(60) * 1000, rng.choice(["get", "get", "post"]), rng.choice(urls)) for _ in range(300)]
    got = access_log.search_success(spark.createDataFrame(rows, "ip string, event_time long, type string, url string"), wait_s=2, block_s=3)
    gets = [r for r in rows if r[2] == "get"]
    expected = []
    for term, url in (("a", urls[0]), ("b", urls[1])):
        found = [r for r in gets if r[3] == url]
        led = sum(any(i[0] == r[0] and i[3].startswith("/item/") and 0 <= i[1] - r[1] <= 2000 for i in gets) for r in found)
        expected.append((term, len(found), len({r[0] for r in found}), led))
    assert sorted(map(tuple, got.collect())) == expected


def test_history_written_twice_stays_the_same(spark, scratch):
    export = spark.createDataFrame([
        (1, 5, None, " PV\t", 10), (1, 5, 3, "pv", 10), (2, 5, 2, "sold", 20), (2, 5, 2, None, 20), (3, 6, None, "buy", 90_000)], BEHAVIOR)
    day = datetime.datetime(2026, 3, 2)
    messages = spark.createDataFrame([
        ("t", 0, 0, day, None, b'{"user_id":1,"item_id":5,"category_id":2,"behavior":"pv","ts":10}'),
        ("t", 0, 1, day, None, b'{"user_id":3,"item_id":6,"behavior":"Buy","ts":90000}'),
        ("t", 0, 2, day, None, b"not json")], MESSAGE)

    def written():
        history.write_behavior_history(export, messages, scratch)
        return [sorted(map(tuple, spark.read.parquet(f"{scratch}/{name}").select(*columns).collect()), key=repr) for name, columns in (
            ("history", ["user_id", "item_id", "category_id", "behavior", "ts", "in_export", "in_topic"]),
            ("unknown_behavior", ["user_id", "behavior", "in_topic"]), ("rejected_messages", ["partition", "offset", "value"]))]

    once = written()
    # Item 5 has category 2 three times and category 3 once; quarantined records vote too.
    assert once == [[(1, 5, 2, "pv", 10, True, True), (1, 5, 3, "pv", 10, True, False), (3, 6, None, "buy", 90_000, True, True)],
                    [(2, "sold", False), (2, None, False)], [(0, 2, b"not json")]]
    assert written() == once
    assert {str(r.day) for r in spark.read.parquet(f"{scratch}/history").select("day").collect()} == {"1970-01-01", "1970-01-02"}


def _share_in_order(scores: dict, bought: set) -> float:
    """Share of pairs of a buyer and another user in which the buyer scores higher; ties count half."""
    others = [s for user, s in scores.items() if user not in bought]
    wins = [(scores[b] > s) + (scores[b] == s) / 2 for b in bought & scores.keys() for s in others]
    return sum(wins) / len(wins)


def test_buyer_scores_rank_and_fit_the_coming_day(spark):
    day, start = datetime.date(2026, 3, 8), 20_520 * 86_400
    behavior = read_table(spark, os.path.join(data_root(), "sf0.01"), "user_behavior")
    rows = behavior.select("user_id", "behavior", "ts").collect()
    visits = Counter(r.user_id for r in rows if r.ts < start)
    bought = {r.user_id for r in rows if r.behavior == "buy" and start <= r.ts < start + 86_400} & visits.keys()
    scores = {r.user_id: r.score for r in buyers.buyer_scores(behavior, day).collect()}
    assert scores.keys() == visits.keys() and all(0 <= s <= 1 for s in scores.values())
    assert _share_in_order(scores, bought) >= _share_in_order(visits, bought) - 0.05
    assert 0.5 <= sum(scores.values()) / len(bought) <= 2


def test_buyer_scores_with_little_history(spark):
    day = datetime.date(1970, 1, 4)
    rows = [(1, 1, None, "buy", 2 * 86_400), (2, 1, None, None, 2 * 86_400), (3, 1, None, "buy", 3 * 86_400)]
    behavior = spark.createDataFrame(rows, BEHAVIOR)
    assert {tuple(r) for r in buyers.buyer_scores(behavior, day).collect()} == {(1, 0.5), (2, 0.5)}
    assert buyers.buyer_scores(behavior.where(F.lit(False)), day).count() == 0
    # Nobody bought on the learned day: scores are still probabilities.
    quiet = spark.createDataFrame([(1, 1, None, "pv", 0), (1, 1, None, "pv", 2 * 86_400), (2, 1, None, "pv", 86_400)], BEHAVIOR)
    scores = {r.user_id: r.score for r in buyers.buyer_scores(quiet, day).collect()}
    assert scores.keys() == {1, 2} and all(0 <= s <= 1 for s in scores.values())
