"""Property tests: blocked arrival-order scans, lateness and changelogs against brute force.

Block and super-block sizes are set tiny so that every example spans many of both.
"""

import time

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from eventide.operators.arrival import running_aggregate
from eventide.plans import access_log, words
from eventide.schemas import LINE

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE_S = 1431857100


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=40),
       how=st.sampled_from(["max", "min", "sum"]), inclusive=st.booleans(), keyed=st.booleans())
def test_running_aggregate_matches_brute_force(spark, rows, how, inclusive, keyed):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k long, v long")
    out = running_aggregate(df, "v", "out", F.floor(F.col("seq") / F.lit(3)), ["seq"],
                            keys=["k"] if keyed else [], how=how, inclusive=inclusive, super_block=2)
    got = {r.seq: r.out for r in out.collect()}
    fold = {"max": max, "min": min, "sum": sum}[how]
    for i, (k, _v) in enumerate(rows):
        seen = [v for j, (kk, v) in enumerate(rows) if (j <= i if inclusive else j < i) and (not keyed or kk == k)]
        assert got[i] == (fold(seen) if seen else None)


def _brute_lateness(seconds):
    counts, late, wm = {}, [], None
    for i, sec in enumerate(seconds):
        t = sec * 1000
        last = (t // 5000) * 5000
        live = [s for s in (last - 5000, last) if wm is None or s + 10000 - 1 + 10000 > wm]
        for s in live:
            counts[s] = counts.get(s, 0) + 1
        if not live:
            late.append(i)
        wm = t - 3000 if wm is None else max(wm, t - 3000)
    return counts, late


@SETTINGS
@given(seconds=st.lists(st.integers(0, 90), min_size=1, max_size=30),
       rejected=st.lists(st.booleans(), min_size=30, max_size=30))
def test_lateness_matches_brute_force(spark, seconds, rejected):
    values, kept = [], []
    for i, sec in enumerate(seconds):
        if rejected[i]:
            values.append(f"bad line {i}")  # rejected lines never move the watermark
        else:
            t = time.strftime("%d/%m/%Y:%H:%M:%S", time.gmtime(BASE_S + sec))
            values.append(f"10.0.0.1 - - {t} +0000 GET /a")
            kept.append((i, BASE_S + sec))
    lines = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], LINE)
    events = access_log.access_log_parse(lines)
    counts, late_idx = _brute_lateness([s for _, s in kept])
    got = {int(r.window_start.timestamp() * 1000): r.event_count
           for r in access_log.sliding_counts_with_lateness(events, block=2).collect()}
    assert got == counts
    late = sorted(r.line_id for r in access_log.late_rows(events, block=2).collect())
    assert late == sorted(kept[i][0] for i in late_idx)


@SETTINGS
@given(lines=st.lists(st.lists(st.sampled_from(["a", "b", "B", "c,"]), max_size=6), min_size=1, max_size=12))
def test_changelog_folds_to_counts(spark, lines):
    df = spark.createDataFrame([(i, None, "  ".join(ws)) for i, ws in enumerate(lines)], LINE)
    state = {}
    for r in words.word_count_changelog(df, block=2).collect():
        if r.is_add:
            assert r.cnt > state.get(r.word, 0)
            state[r.word] = r.cnt
        else:
            assert state.pop(r.word) == r.cnt
    expected = {}
    for ws in lines:
        for w in ws:
            expected[w] = expected.get(w, 0) + 1
    assert state == expected
