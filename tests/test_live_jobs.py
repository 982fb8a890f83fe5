"""Live jobs over state saved per micro-batch, against brute force on rows made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest

from eventide.streaming.carts import land_carts, listed_carts
from eventide.streaming.hot_items_live import land_rankings, rankings
from eventide.streaming.log_firings import land_firings, landed_firings
from eventide.streaming.positions import _known_blocks, first_deliveries, offset_ranges

BASE = datetime(2026, 3, 2)
SECONDS = [*range(1, 19), 2, 23, 3, 7]


def log_events(spark, seconds):
    start = int((BASE - datetime(1970, 1, 1)).total_seconds() * 1000)
    rows = [(k, "ip", start + t * 1000, "+0000", "get", "/", BASE + timedelta(seconds=k)) for k, t in seconds]
    return spark.createDataFrame(rows, "line_id long, ip string, event_time long, time_zone string, type string, url string, received_at timestamp")


def firings(batches):
    """(batch, end, count) of windows of 10 s every 5 s, with 3 s of disorder and 10 s of lateness."""
    latest, held, fired, out = None, {}, set(), []
    for number, batch in batches:
        touched = set()
        for t in batch:
            for end in range(t // 5 * 5 + 5, t // 5 * 5 + 11, 5):
                if latest is None or not end * 1000 - 1 + 10_000 <= latest * 1000 - 3_000:
                    held[end] = held.get(end, 0) + 1
                    touched.add(end)
        latest = max([*batch, *([] if latest is None else [latest])])
        for end in held:
            if end * 1000 - 1 <= latest * 1000 - 3_000 and (end in touched or end not in fired):
                fired.add(end)
                out.append((number, end, held[end]))
    return sorted(out)


@pytest.mark.parametrize("cuts", [[22], [5, 19, 22], [18, 20, 22]])
def test_windows_fire_once_and_again_for_late_rows(spark, scratch, cuts):
    at = 0
    for batch_id, cut in enumerate(cuts):
        for _ in range(1 + batch_id % 2):  # a replay writes the same again
            land_firings(log_events(spark, list(enumerate(SECONDS))[at:cut]), batch_id, scratch, span_ms=1000)
        at = cut
    found = sorted(((r.batch_start - BASE).seconds, (r.window_end - BASE).seconds, r.event_count) for r in landed_firings(spark, scratch).collect())
    assert found == firings([(k, [t]) for k, t in enumerate(SECONDS)])
    assert [row[1:] for row in found] == [(5, 4), (10, 9), (15, 10), (10, 10), (20, 9), (15, 11)]


def test_spans_of_many_rows_fire_as_a_whole(spark, scratch):
    rnd = random.Random(4)
    rows = [(k, max(0, k // 2 + rnd.choice([0, 0, 1, 2, -4, -15, -40]))) for k in range(150)]
    for batch_id, (low, high) in enumerate([(0, 70), (70, 80), (80, 150)]):
        land_firings(log_events(spark, rows[low:high]), batch_id, scratch, span_ms=10_000)
    found = sorted(((r.batch_start - BASE).seconds // 10, (r.window_end - BASE).seconds, r.event_count) for r in landed_firings(spark, scratch).collect())
    assert found == firings([(n, [t for k, t in rows if k // 10 == n]) for n in range(15)])


def test_late_purchases_withdraw_listed_carts(spark, scratch):
    rnd = random.Random(8)
    day = 86_400
    rows = [(rnd.randint(1, 3), rnd.randint(1, 3), rnd.randint(0, 40) * day // 8, rnd.choice(["cart", "cart", "buy", "pv"])) for _ in range(60)]
    rows += [(9, 9, 100, "cart"), (1, 1, 9 * day, "pv"), (9, 9, 100 + day, "buy")]
    for seed in range(2):
        target, order = f"{scratch}/{seed}", rows[:-1]
        rnd.shuffle(order)
        batches = [order[:15], order[15:16], order[16:], [rows[-1]]]
        for batch_id, batch in enumerate(batches):
            land_carts(spark.createDataFrame(batch, "user_id long, item_id long, ts long, behavior string"), batch_id, target)
            done = [row for some in batches[:batch_id + 1] for row in some]
            latest = max(ts for _, _, ts, _ in done)
            expected = {(u, i, t) for u, i, t, b in done if b == "cart" and t + day <= latest
                        and not any((u, i, "buy") == (v, j, c) and t <= s <= t + day for v, j, s, c in done)}
            assert {tuple(r) for r in listed_carts(spark, target).collect()} == expected
            if batch_id >= 2:  # listed, and withdrawn by the last purchase
                assert ((9, 9, 100) in expected) == (batch_id == 2)


def test_redelivered_positions_are_dropped_with_few_ranges(spark, scratch):
    batches = [[(0, k) for k in range(100)] + [(1, 5)], [(0, k) for k in range(90, 200)] + [(1, 4), (1, 5)], [(1, 3), (0, 250), (0, 150), (2, 0)]]
    done = set()
    for batch_id, batch in enumerate(batches):
        frame = spark.createDataFrame([("t", p, o, "x") for p, o in batch * 2], "topic string, partition int, offset long, value string")
        for _ in range(2):  # a replay finds the same messages new
            new = [(r.partition, r.offset) for r in first_deliveries(frame, batch_id, scratch).collect()]
            assert sorted(new) == sorted(set(batch) - done)
        done |= set(batch)
    kept = spark.read.parquet(f"{scratch}/batch_id=2").select("partition", "first", "last").collect()
    assert sorted(map(tuple, kept)) == [(0, 0, 199), (0, 250, 250), (1, 3, 5), (2, 0, 0)]


def test_each_message_is_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    kind = "topic string, partition int, offset long, item_id long, behavior string, ts long"
    for batch_id in range(2):
        rows = [("t", 0, k, 1, "pv", k) for k in range(100 * batch_id, 100 * batch_id + 100)]
        land_rankings(spark.createDataFrame(rows, kind).mapInPandas(seen, kind), batch_id, scratch)
    assert computed.value == 200


def test_messages_meet_only_the_ranges_of_their_block(spark, scratch):
    # Every second offset is missing, so that each message is a range of its own.
    first = spark.range(0, 40_000, 2).selectExpr("'t' topic", "0 partition", "id offset")
    assert first_deliveries(first, 0, scratch).count() == 20_000
    again = spark.range(30_000, 50_000).selectExpr("'t' topic", "0 partition", "id offset")
    assert first_deliveries(again, 1, scratch).count() == 15_000
    assert _known_blocks(spark.read.parquet(f"{scratch}/batch_id=0"), offset_ranges(again)).count() == 5_000
    long = spark.createDataFrame([("t", 0, 0, 10**12)], "topic string, partition int, first long, last long")
    assert {(r["first"], r["last"]) for r in _known_blocks(long, offset_ranges(again)).collect()} == {(30_000, 49_999)}


@pytest.mark.parametrize("cuts", [[200], [70, 71, 200]])
def test_live_rankings_count_until_a_window_closes(spark, scratch, cuts):
    rnd = random.Random(2)
    rows = [("t", 0, k, rnd.randint(1, 7), rnd.choice(["pv", "pv", "buy"]), 100 * k - rnd.choice([0, 0, 50, 4000, 9000])) for k in range(200)]
    counts, latest, at = {}, None, 0
    for batch_id, cut in enumerate(cuts):
        batch = rows[at:cut]
        land_rankings(spark.createDataFrame(batch + batch[:5], "topic string, partition int, offset long, item_id long, behavior string, ts long"), batch_id, scratch)
        for *_, item, behavior, ts in batch:
            for end in range(ts // 300 * 300 + 300, ts // 300 * 300 + 3601, 300):
                if behavior == "pv" and (latest is None or end > latest):
                    counts[end, item] = counts.get((end, item), 0) + 1
        latest, at = max([row[-1] for row in batch] + ([] if latest is None else [latest])), cut
    expected = []
    for end in {end for end, _ in counts}:
        best = sorted((-n, item) for (e, item), n in counts.items() if e == end)[:4]
        expected += [(end * 1000, rank, item, -n) for rank, (n, item) in enumerate(best, 1)]
    assert sorted(map(tuple, rankings(spark, scratch).collect())) == sorted(expected)
