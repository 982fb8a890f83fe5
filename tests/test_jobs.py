"""Jobs on small hand-built inputs (including odd rows), and laws checked against brute force."""

import collections
import os
import time

import pytest
from pyspark.sql import functions as F

from eventide.functions.behavior_json import decode_behavior, encode_behavior_exact
from eventide.functions.timefmt import log_time_text
from eventide.operators.enrich import LookupTimeout, async_enrich
from eventide.plans import access_log, behavior, feeds, messages, roster, words
from eventide.schemas import BEHAVIOR, GRADE, LINE, MESSAGE, ROSTER_LINE, SALARY
from eventide.sinks.files import write_csv
from eventide.sources.files import scan_csv_typed
from eventide.sources.tables import read_table

from .conftest import data_root

T0 = 1511658000  # 2017-11-26 01:00:00 UTC


def _behavior_sample(spark):
    offsets = {1715: [0, 180, 330, 3600], 2244074: [60, 240, 570], 3611281: [120, 300], 1256540: [540]}
    rows, user = [], 1
    for item, offs in offsets.items():
        for o in offs:
            rows.append((user, item, 1, "pv", T0 + o))
            user += 1
    # Odd rows: other case, spaces, null and unknown behaviours never count as views.
    rows += [(50, 1715, 1, "PV", T0), (51, 1715, None, " pv", T0), (52, 1715, 1, None, T0), (53, 9, 1, "view", T0)]
    return spark.createDataFrame(rows, BEHAVIOR)


def test_hot_items_sample(spark):
    out = behavior.hot_items(_behavior_sample(spark)).collect()
    by_end = collections.defaultdict(list)
    for r in out:
        by_end[r.window_end].append((r.rank, r.item_id, r.view_count))
    assert len(out) == 62 and len(by_end) == 24

    def end(minutes):
        return (T0 + minutes * 60) * 1000

    assert sorted(by_end[end(5)]) == [(1, 1715, 2), (2, 2244074, 2), (3, 3611281, 1)]
    assert sorted(by_end[end(10)]) == [(1, 1715, 3), (2, 2244074, 3), (3, 3611281, 2), (4, 1256540, 1)]
    assert sorted(by_end[end(65)]) == [(1, 1715, 2), (2, 1256540, 1), (3, 2244074, 1), (4, 3611281, 1)]
    assert sorted(by_end[end(120)]) == [(1, 1715, 1)]
    report = behavior.hot_items_report(behavior.hot_items(_behavior_sample(spark)))
    text = report.where(F.col("window_end") == end(5)).first().report
    assert text == ("time: 2017-11-26 01:04:59.999\nNo 1: item_id=1715 views=2\n"
                    "No 2: item_id=2244074 views=2\nNo 3: item_id=3611281 views=1")


def test_hot_items_per_category_across_spans(spark):
    """Windows over the border of two spans, repeats, ties and a null category, against a count of every window."""
    t0 = T0 // 14_400 * 14_400  # where a span begins
    rows = [(u, item, cat, "pv", t0 + 60 * minute) for u, (item, cat, minute) in enumerate(
        [(i, 1, m) for i in range(1, 7) for m in range(-70, 80, 7 + i)] + [(9, 2, -5), (9, 2, -5), (8, 2, 0), (8, 2, 239), (7, None, 0), (1, 2, -1)])]
    counts = collections.defaultdict(collections.Counter)
    for _, item, cat, _, ts in rows:
        for k in range(12):
            if cat is not None:
                counts[(ts // 300 * 300 + 3600 - 300 * k) * 1000, cat][item] += 1
    expected = {(end, cat, rank, item, n) for (end, cat), c in counts.items()
                for rank, (item, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:4], 1)}
    got = [tuple(r) for r in behavior.hot_items_per_category(spark.createDataFrame(rows, BEHAVIOR)).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_hourly_pv_uv_sample(spark):
    got = sorted(tuple(r) for r in behavior.hourly_pv_uv(_behavior_sample(spark).where("user_id < 50")).collect())
    assert got == [("2017-11-26 01:00", 9, 9), ("2017-11-26 02:00", 1, 1)]


def _lines(spark, values):
    return spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], LINE)


def test_access_log_parse_routes_and_rejects(spark):
    base = "10.0.0.1 - - 17/05/2015:10:05:01 +0000 {} /Index.html"
    values = [base.format("GET"), base.format("POST"), base.format("HEAD"),
              "10.0.0.1 - - 17/05/2015:10:05:01 +0800 get /Index.html",
              "10.0.0.1 - - 17/May/2015:10:05:01 +0000 GET /x", "10.0.0.1 - - 17/05/2015:10:05:01 +0000 GET",
              "  " + base.format("GET"), "", "10.0.0.1\t-  - 31/04/2015:10:05:01 +0000 GET /x  \t",
              "10.0.0.1 - - 17/05/2015:10:05:01 +0000 GET /x HTTP/1.1 200 5"]
    parsed = {r.line_id: r for r in access_log.access_log_parse(_lines(spark, values)).collect()}
    assert tuple(parsed[0])[1:] == ("10.0.0.1", 1431857101000, "+0000", "get", "/index.html")
    assert parsed[3].event_time == 1431857101000 and parsed[3].time_zone == "+0800"
    assert sorted(parsed) == [0, 1, 2, 3, 9]
    rejects = sorted(r.line_id for r in access_log.access_log_rejects(_lines(spark, values)).collect())
    assert rejects == [4, 5, 6, 7, 8]
    routes = {r.line_id: r.route for r in access_log.method_routes(access_log.access_log_parse(_lines(spark, values))).collect()}
    assert routes == {0: "side", 1: "main", 3: "side", 9: "side"}
    assert spark.range(1).select(log_time_text(F.lit(1431857101000)).alias("t")).first().t == "2015-05-17 10:05:01:000"


def test_sliding_counts_with_lateness_fixture(spark):
    t = "10.0.0.1 - - 17/05/2015:10:05:{:02d} +0000 GET /a"
    seconds = list(range(1, 19)) + [2, 23, 3, 7]
    events = access_log.access_log_parse(_lines(spark, [t.format(s) for s in seconds]))
    base_ms = 1431857100000
    counts = {(r.window_end.timestamp() * 1000 - base_ms) // 1000: r.event_count
              for r in access_log.sliding_counts_with_lateness(events).collect()}
    assert counts == {5: 4, 10: 10, 15: 11, 20: 9, 25: 5, 30: 1}
    late = access_log.late_rows(events).collect()
    assert [(r.event_time - base_ms) // 1000 for r in late] == [3] and late[0].watermark == base_ms + 20000
    backfill = {(r.window_end.timestamp() * 1000 - base_ms) // 1000: r.event_count
                for r in access_log.window_counts_backfill(events).collect()}
    assert all(backfill[k] >= v for k, v in counts.items())


def _roster(spark, items):
    st = [(seq, None, line) for seq, kind, line in items if kind == "student"]
    sc = [(seq, None, line) for seq, kind, line in items if kind == "score"]
    from eventide.functions.parsing import parse_roster
    return parse_roster(spark.createDataFrame(st, ROSTER_LINE), spark.createDataFrame(sc, ROSTER_LINE)).where("_ok")


def test_roster_fixture(spark):
    valid = _roster(spark, [(1, "student", "11,foo"), (2, "score", "100,math,11,97"),
                            (3, "score", "101,english,11,98"), (4, "student", "11,FOO1"),
                            (5, "student", "x1,bad"), (6, "score", "102,math,11,97x"), (7, "student", ""),
                            (8, "score", "103, math,12,5"), (9, "score", "104,math,13")])
    assert roster.latest_score_total(valid).first().cnt == 195
    assert roster.plain_score_total(valid).first().cnt == 390
    assert [tuple(r) for r in roster.latest_student(valid).collect()] == [(11, "foo1", 4)]
    assert [tuple(r) for r in roster.score_total_changelog(valid).collect()] == [(True, 97), (False, 97), (True, 195)]
    assert [tuple(r) for r in roster.student_score_totals(valid).collect()] == [(11, "foo1", 2, 195)]


def test_scores_before_their_student(spark):
    valid = _roster(spark, [(1, "score", "100,math,7,10"), (2, "score", "101,math,7,0"), (3, "student", "7,a"),
                            (4, "score", "102,math,8,3")])
    assert [tuple(r) for r in roster.score_total_changelog(valid).collect()] == [(True, 10)]
    assert roster.latest_score_total(valid).first().cnt == 10
    empty = _roster(spark, [(1, "score", "100,math,7,10")])
    assert empty.count() == 1 and roster.latest_score_total(empty).first().cnt is None


def test_word_fixtures(spark):
    lines = _lines(spark, ["foo, bar", "FOO café", "", "  "])
    assert sorted(tuple(r) for r in words.word_count(lines).collect()) == [("bar", 1), ("caf", 1), ("foo", 2)]
    assert [tuple(r) for r in words.word_sum_having(lines).collect()] == [("foo", 2)]


def test_window_join_fixture(spark):
    g = spark.createDataFrame([("n", v, None) for v in (1, 2, 10)], GRADE).withColumn(
        "ts", F.timestamp_seconds(F.col("grade")))
    s = spark.createDataFrame([("n", v, None) for v in (9, 11)], SALARY).withColumn(
        "ts", F.timestamp_seconds(F.col("salary")))
    got = sorted(tuple(r)[1:] for r in feeds.grade_salary_window_join(g, s, size_ms=10_000).collect())
    assert got == [(1, 9), (2, 9), (10, 11)]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_frequent_words_within_bounds(spark, table_set):
    lines = read_table(spark, os.path.join(data_root(), table_set), "word_lines")
    exact = {r.word: r.cnt for r in words.word_count(lines).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_cnt for r in words.frequent_words_approx(lines).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * n


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_hourly_uv_estimate_bounds(spark, table_set):
    ub = read_table(spark, os.path.join(data_root(), table_set), "user_behavior")
    exact = {r.dt: (r.pv, r.uv) for r in behavior.hourly_pv_uv(ub).collect()}
    for r in behavior.hourly_uv_approx(ub).collect():
        pv, uv = exact[r.dt]
        assert r.pv == pv
        assert abs(r.uv_estimate - uv) <= 0.05 * uv and (uv > 100 or r.uv_estimate == uv)
    # Many distinct users in one hour: the estimate stays within 5%.
    big = spark.range(200_000).select(F.col("id").alias("user_id"), F.lit(1).alias("item_id"),
                                      F.lit(1).alias("category_id"), F.lit("pv").alias("behavior"),
                                      F.lit(T0).alias("ts"))
    est = behavior.hourly_uv_approx(big).first().uv_estimate
    assert abs(est - 200_000) <= 0.05 * 200_000


def test_json_decode_rules(spark):
    # Made-up message values covering each decoding rule.
    values = {
        0: '{"user_id":1,"item_id":2,"category_id":3,"behavior":"pv","ts":4}',
        1: '{"userId":1,"itemId":2,"categoryId":3,"behavior":"Cart","ts":4}',
        2: '{"user_id":"12","item_id":"-2","behavior":"pv","ts":"4","note":"x","props":{"a":1}}',
        3: '{"user_id":1,"item_id":2,"category_id":null,"behavior":"pv","ts":4}',
        4: '{"user_id":1.5,"item_id":2,"behavior":"pv","ts":4}',
        5: '{"user_id":1,"item_id":2,"behavior":5,"ts":4}',
        6: '{"user_id":1,"item_id":2,"behavior":"pv","ts":4',
        7: '1,2,3,pv,4',
        8: None,
        9: '[{"user_id":1}]',
        10: '{"user_id":null,"userId":1,"item_id":2,"behavior":"pv","ts":4}',
        11: '{"user_id":1,"item_id":2,"category_id":"x","behavior":"pv","ts":4}',
        12: '{"user_id":1,"item_id":2,"category_id":3000000000,"behavior":"pv","ts":4}',
        13: '{"user_id":99999999999999999999,"item_id":2,"behavior":"pv","ts":4}',
        14: '{"USER_ID":1,"item_id":2,"behavior":"pv","ts":4}',
    }
    rows = [("t", 0, k, None, None, v.encode() if v else None) for k, v in values.items()]
    df = decode_behavior(spark.createDataFrame(rows, MESSAGE))
    got = {r.offset: (r._ok, r.user_id, r.item_id, r.category_id, r.behavior, r.ts) for r in df.collect()}
    assert got[0] == (True, 1, 2, 3, "pv", 4)
    assert got[1] == (True, 1, 2, 3, "Cart", 4)
    assert got[2] == (True, 12, -2, None, "pv", 4)
    assert got[3] == (True, 1, 2, None, "pv", 4)
    assert {k for k, v in got.items() if not v[0]} == {4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14}


def test_publish_exact_text(spark):
    rows = [(1, 2, None, 'é "q"', 5), (1, 2, 3, None, 5)]
    df = spark.createDataFrame(rows, BEHAVIOR).select(encode_behavior_exact().alias("v"))
    assert [r.v for r in df.collect()] == ['{"user_id":1,"item_id":2,"behavior":"é \\"q\\"","ts":5}',
                                          '{"user_id":1,"item_id":2,"category_id":3,"ts":5}']


def test_csv_round_trip_and_quarantine(spark, scratch):
    rows = [(1, 2, 3, "pv", 4), (1, None, None, None, 4), (5, 6, 7, "", 8), (9, 9, 9, " pv ", 9),
            (1, 1, 1, 'a,"b"', 1), (2, 2, 2, "x\ny", 2), (2, 2, 2, "x\ny", 2)]
    df = spark.createDataFrame(rows, BEHAVIOR)
    write_csv(df, f"{scratch}/out")
    good, bad = scan_csv_typed(spark, f"{scratch}/out")
    assert sorted(map(tuple, good.collect()), key=repr) == sorted(rows, key=repr)
    assert bad.count() == 0
    with open(f"{scratch}/out/extra.csv", "w") as fh:
        fh.write("1,2,x,pv,4\n")
    good, bad = scan_csv_typed(spark, f"{scratch}/out")
    assert good.count() == len(rows) and [r.line for r in bad.collect()] == ["1,2,x,pv,4"]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_running_totals_and_changelog_laws(spark, table_set):
    lines = read_table(spark, os.path.join(data_root(), table_set), "word_lines")
    totals = words.word_running_totals(lines)
    per_word = totals.groupBy("word").agg(F.max("running_cnt").alias("m"), F.count(F.lit(1)).alias("n"),
                                          F.countDistinct("running_cnt").alias("d"))
    assert per_word.where("m != n OR d != n").count() == 0
    log = words.word_count_changelog(lines).collect()
    state = {}
    for r in log:
        if r.is_add:
            assert r.cnt > state.get(r.word, 0)
            state[r.word] = r.cnt
        else:
            assert state.pop(r.word) == r.cnt
    final = {r.word: r.cnt for r in words.continuous_word_count_final(lines).collect()}
    assert state == final


def test_async_enrich_order_bound_timeout_and_failure(spark):
    import threading

    df = spark.range(0, 1000, numPartitions=2).select(F.col("id").alias("value"))

    class Slow:
        """A lookup that reports how many lookups of its task were running when it started."""

        def __init__(self):
            self.now, self.lock = 0, threading.Lock()

        def __getstate__(self):
            return {}

        def __setstate__(self, _state):
            self.now, self.lock = 0, threading.Lock()

        def __call__(self, row):
            with self.lock:
                self.now += 1
                seen = self.now
            time.sleep(0.0005 * (row[0] % 7))
            with self.lock:
                self.now -= 1
            return [(row[0], f"key-{row[0] % 10}", seen)]

    slow = Slow()

    out = async_enrich(df, slow, ["value"], "value long, key string, seen long", capacity=20, ordered=True).collect()
    assert [r.value for r in out] == list(range(1000))
    assert max(r.seen for r in out) <= 20
    assert collections.Counter(r.key for r in out) == {f"key-{i}": 100 for i in range(10)}
    unordered = async_enrich(df, slow, ["value"], "value long, key string, seen long", ordered=False).collect()
    assert sorted(r.value for r in unordered) == list(range(1000))

    def hang(row):
        time.sleep(5)
        return [(row[0], "k")]

    with pytest.raises(Exception, match="LookupTimeout|exceeded"):
        async_enrich(df.limit(3), hang, ["value"], "value long, key string", timeout_s=0.5).collect()

    def fail(row):
        raise RuntimeError("lookup failed")

    with pytest.raises(Exception, match="lookup failed"):
        async_enrich(df, fail, ["value"], "value long, key string").collect()
    assert LookupTimeout


def test_method_routes_written_as_two_tables(spark, scratch):
    base = "10.0.0.1 - - 17/05/2015:10:05:01 +0000 {} /x"
    events = access_log.access_log_parse(_lines(spark, [base.format(m) for m in ("GET", "POST", "HEAD", "get")]))
    access_log.write_method_routes(events, f"{scratch}/routes")
    main = spark.read.parquet(f"{scratch}/routes/route=main").collect()
    side = spark.read.parquet(f"{scratch}/routes/route=side").collect()
    assert [r.line_id for r in main] == [1] and sorted(r.line_id for r in side) == [0, 3]


def test_user_aggregate_matches_builtin_count(spark):
    from eventide.operators.user_aggregate import CountAggregate, window_aggregate
    from eventide.operators.windows import sliding_counts

    ub = read_table(spark, os.path.join(data_root(), "sf0.001"), "user_behavior").where("behavior = 'pv'")
    ub = ub.withColumn("t_ms", F.col("ts") * 1000)
    got = window_aggregate(ub, "t_ms", 3_600_000, 300_000, ["item_id"], ["user_id"], CountAggregate(),
                           "view_count long")
    expected = sliding_counts(ub, ["item_id"], "t_ms", 3_600_000, 300_000, count_col="view_count")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_sliding_counts_on_odd_rows(spark):
    """Null keys form a group, null times none; repeats, gaps, full hours apart and times before 1970 count as they are."""
    from eventide.operators.windows import sliding_counts

    size, slide = 60, 5
    rows = [("a", t) for t in (0, 0, 0, 4, 5, 59, 60, 64, 120, 300, -1, -61)] + [("b", 7), ("b", 67), (None, 7), (None, 7), (None, None), ("c", None)]
    expected = collections.Counter((t // slide * slide - k * slide, key) for key, t in rows if t is not None for k in range(size // slide))
    df = spark.createDataFrame(rows, "k string, t long")
    got = sliding_counts(df, ["k"], "t", size, slide).collect()
    assert {(r.window_start, r.k): r.cnt for r in got} == expected and len(got) == len(expected)
    assert all(r.window_end == r.window_start + size for r in got)
    # Weights that are null or cancel out leave their windows in place.
    weighted = spark.createDataFrame([("a", 0, 2), ("a", 1, -2), ("b", 0, None)], "k string, t long, w int")
    sums = {(r.k, r.cnt) for r in sliding_counts(weighted, ["k"], "t", size, slide, weight="w").collect()}
    assert sums == {("a", 0), ("b", None)}
    assert sliding_counts(df.where("false"), ["k"], "t", size, slide).count() == 0


def test_small_column_jobs(spark, scratch):
    from eventide.functions.parsing import parse_roster
    from eventide.functions.timefmt import millis_to_seconds, stamp_arrival
    from eventide.sources.files import scan_text_lines
    from eventide.streaming.roster import split_pairs

    # Truncating division toward zero, as integer division of epoch milliseconds does.
    got = [r.s for r in spark.createDataFrame([(1999,), (-1999,), (0,)], "ms long")
           .select(millis_to_seconds("ms").alias("s")).collect()]
    assert got == [1, -1, 0]
    stamped = stamp_arrival(spark.createDataFrame([(1,)], "x int"))
    assert stamped.first().arrived_at is not None
    kept = spark.createDataFrame([(1, None)], "x int, arrived_at timestamp")
    assert stamp_arrival(kept).first().arrived_at is None
    with open(f"{scratch}/lines.txt", "w") as fh:
        fh.write("a b\n\nc\n")
    assert [r.value for r in scan_text_lines(spark, f"{scratch}/lines.txt").collect()] == ["a b", "", "c"]
    pairs = spark.createDataFrame([((1, "name:1"), (0, None, 1, 2))],
                                  "student struct<id:int,name:string>, score struct<id:int,name:string,sid:int,score:int>")
    st, sc = split_pairs(pairs)
    assert st.columns == ["id", "name"] and sc.columns == ["id", "name", "sid", "score"]
    parsed = parse_roster(spark.createDataFrame([(1, None, "7,a"), (2, None, "x,b")], ROSTER_LINE),
                          spark.createDataFrame([(3, None, "1,m,7")], ROSTER_LINE))
    assert sorted(r.seq for r in roster.roster_quarantine(parsed).collect()) == [2, 3]


def test_kafka_record_frames_carry_source_position(spark):
    from eventide.sinks.kafka import kafka_frame

    msgs = read_table(spark, os.path.join(data_root(), "sf0.01"), "behavior_messages")
    records = kafka_frame(messages.topic_copy(messages.decode(msgs)))
    assert records.columns == ["topic", "key", "value", "headers"]
    row = records.first()
    headers = {h.key: bytes(h.value).decode() for h in row.headers}
    assert set(headers) == {"source_partition", "source_offset", "source_timestamp"}
    assert all(v.lstrip("-").isdigit() for v in headers.values())


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_score_total_changelog_folds_to_the_total(spark, table_set):
    base = os.path.join(data_root(), table_set)
    total = roster.student_latest_score_total_job(spark, base).first().cnt
    value = None
    for r in roster.student_score_total_changelog_job(spark, base).collect():
        if r.is_add:
            assert value is None
            value = r.cnt
        else:
            assert value == r.cnt
            value = None
    assert value == total


def test_time_labels_ignore_the_session_time_zone(spark):
    from eventide.functions.timefmt import hour_label_of_seconds, parse_log_time_millis, utc_millis_text

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2026-03-08 07:30 UTC is 02:30 New York wall-clock time, inside its daylight-saving gap.
        df = spark.createDataFrame([(1772955000,)], "ts long").select(
            hour_label_of_seconds("ts").alias("dt"),
            utc_millis_text(F.col("ts") * 1000).alias("txt"),
            parse_log_time_millis(F.lit("08/03/2026:07:30:00")).alias("ms"))
        row = df.first()
        assert (row.dt, row.txt, row.ms) == ("2026-03-08 07:00", "2026-03-08 07:30:00.000", 1772955000000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
