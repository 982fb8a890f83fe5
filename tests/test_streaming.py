"""Streaming jobs on small, hand-built inputs: each file is one micro-batch."""

import os
import time

import pytest
from pyspark.sql import functions as F

from eventide.schemas import LINE, MESSAGE, ROSTER_LINE
from eventide.sinks.files import read_batches
from eventide.sources.files import stream_files
from eventide.streaming import hot_items as hot_stream
from eventide.streaming import log_windows, roster as roster_stream, words as word_stream

BASE_S = 1431857100  # 2015-05-17 10:05:00 UTC


def _log_line(i, sec):
    t = time.strftime("%d/%m/%Y:%H:%M:%S", time.gmtime(BASE_S + sec))
    return (i, None, f"10.0.0.{i % 5} - - {t} +0000 GET /p{i}")


def _feed(spark, folder, batches, schema):
    """Write each batch as its own file, in order."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)


def _run(spark, start_fn):
    q = start_fn()
    q.awaitTermination()
    assert q.exception() is None


def test_log_windows_fire_refire_and_late_rows(spark, scratch):
    seconds = list(range(1, 19)) + [2, 23, 3, 7]
    batches = [[_log_line(i, s)] for i, s in enumerate(seconds)]
    _feed(spark, f"{scratch}/in", batches, LINE)
    lines = stream_files(spark, f"{scratch}/in", LINE, max_files_per_trigger=1)
    _run(spark, lambda: log_windows.start_log_windows(spark, lines, f"{scratch}/landed", f"{scratch}/ck",
                                                      available_now=True))
    counts = log_windows.landed_window_counts(spark, f"{scratch}/landed")
    got = {(r.window_end.timestamp() - BASE_S): r.event_count for r in counts.collect()}
    assert got == {5: 4, 10: 10, 15: 11, 20: 9, 25: 5, 30: 1}
    late = log_windows.landed_late_rows(spark, f"{scratch}/landed").collect()
    assert [(r.event_time // 1000 - BASE_S) for r in late] == [3]


def test_continuous_word_count_refuses_append_and_records_updates(spark, scratch):
    _feed(spark, f"{scratch}/in", [[(1, None, "a b  a")], [(2, None, "A\tb")], [(3, None, "")]], LINE)
    lines = stream_files(spark, f"{scratch}/in", LINE, max_files_per_trigger=1)
    with pytest.raises(ValueError):
        word_stream.start_continuous_word_count(spark, lines, f"{scratch}/out", f"{scratch}/ck", output_mode="append")
    _run(spark, lambda: word_stream.start_continuous_word_count(
        spark, stream_files(spark, f"{scratch}/in", LINE, max_files_per_trigger=1), f"{scratch}/out",
        f"{scratch}/ck", available_now=True))
    latest = {r.word: r.cnt for r in word_stream.latest_counts(spark, f"{scratch}/out").collect()}
    assert latest == {"a": 2, "b": 2, "A": 1}
    history = read_batches(spark, f"{scratch}/out").where("word = 'b'").orderBy("batch_id").collect()
    assert [r.cnt for r in history] == [1, 2]
    # A restart on the same checkpoint with no new files writes nothing new.
    before = read_batches(spark, f"{scratch}/out").count()
    _run(spark, lambda: word_stream.start_continuous_word_count(
        spark, stream_files(spark, f"{scratch}/in", LINE, max_files_per_trigger=1), f"{scratch}/out",
        f"{scratch}/ck", available_now=True))
    assert read_batches(spark, f"{scratch}/out").count() == before


def test_word_count_changelog_folds_to_counts(spark, scratch):
    _feed(spark, f"{scratch}/in", [[(1, None, "x y x")], [(2, None, "x")], [(3, None, "y z")]], LINE)
    _run(spark, lambda: word_stream.start_word_count_changelog(
        spark, stream_files(spark, f"{scratch}/in", LINE, max_files_per_trigger=1), f"{scratch}/out",
        f"{scratch}/ck", available_now=True))
    rows = read_batches(spark, f"{scratch}/out").orderBy("batch_id", "step").collect()
    folded = {}
    for r in rows:
        if r.is_add:
            folded[r.word] = r.cnt
        else:
            assert folded.pop(r.word) == r.cnt
    assert folded == {"x": 3, "y": 2, "z": 1}


def test_hot_items_stream_emits_closed_windows(spark, scratch):
    def msg(off, item, sec, behavior="pv"):
        value = f'{{"user_id":1,"item_id":{item},"behavior":"{behavior}","ts":{BASE_S + sec}}}'.encode()
        return ("behavior_events", 0, off, None, None, bytearray(value))
    batches = [[msg(0, 7, 0), msg(1, 8, 60), msg(1, 8, 60)], [msg(2, 8, 120)], [msg(3, 9, 7200, "cart")]]
    _feed(spark, f"{scratch}/in", batches, MESSAGE)
    _run(spark, lambda: hot_stream.start_hot_items_stream(
        spark, stream_files(spark, f"{scratch}/in", MESSAGE, max_files_per_trigger=1), f"{scratch}/out",
        f"{scratch}/ck", available_now=True))
    out = read_batches(spark, f"{scratch}/out")
    first_end = (BASE_S // 300) * 300 * 1000 + 300_000
    top = [(r.rank, r.item_id, r.view_count) for r in out.where(F.col("window_end") == first_end).orderBy("rank").collect()]
    assert top == [(1, 8, 2), (2, 7, 1)]


def test_student_score_streams(spark, scratch):
    # Fixture order: student 11, score 97, score 98, student 11 re-sent.
    st = [[(1, None, "11,foo")], [], [], [(4, None, "11,foo1")]]
    sc = [[], [(2, None, "100,math,11,97")], [(3, None, "101,english,11,98")], []]
    for i, (a, b) in enumerate(zip(st, sc)):
        _feed(spark, f"{scratch}/st", [a], ROSTER_LINE)
        _feed(spark, f"{scratch}/sc", [b], ROSTER_LINE)
    students = stream_files(spark, f"{scratch}/st", ROSTER_LINE, max_files_per_trigger=1)
    scores = stream_files(spark, f"{scratch}/sc", ROSTER_LINE, max_files_per_trigger=1)
    _run(spark, lambda: roster_stream.start_student_score_join(
        spark, students, scores, f"{scratch}/join", f"{scratch}/ck1", available_now=True))
    assert sorted(tuple(r) for r in read_batches(spark, f"{scratch}/join").select("id", "name", "eid", "score").collect()) == [
        (11, "foo", 100, 97), (11, "foo", 101, 98), (11, "foo1", 100, 97), (11, "foo1", 101, 98)]
    _run(spark, lambda: roster_stream.start_score_total_changelog(
        spark, students, scores, f"{scratch}/log", f"{scratch}/ck2", available_now=True))
    rows = read_batches(spark, f"{scratch}/log").orderBy("batch_id", "is_add").collect()
    total = None
    for r in rows:
        if r.is_add:
            total = r.cnt
        else:
            assert total == r.cnt
    assert total == 195


def test_grade_salary_stream_join_fixture(spark, scratch):
    from eventide.schemas import GRADE, SALARY
    from eventide.streaming import feeds as feed_stream
    import datetime as dt

    def at(sec):
        return dt.datetime(2026, 3, 2, 0, 0, 0) + dt.timedelta(seconds=sec)

    _feed(spark, f"{scratch}/g", [[("n", v, at(v))] for v in (1, 2, 10)], GRADE)
    _feed(spark, f"{scratch}/s", [[("n", v, at(v))] for v in (9, 11)], SALARY)
    _run(spark, lambda: feed_stream.start_grade_salary_join(
        spark, stream_files(spark, f"{scratch}/g", GRADE), stream_files(spark, f"{scratch}/s", SALARY),
        f"{scratch}/out", f"{scratch}/ck", size="10 seconds", delay="10 seconds", available_now=True))
    got = sorted((r.grade, r.salary) for r in read_batches(spark, f"{scratch}/out").collect())
    assert got == [(1, 9), (2, 9), (10, 11)]


def test_enrich_stream_counts(spark, scratch):
    from eventide.schemas import BEHAVIOR
    from eventide.streaming import enrich as enrich_stream

    _feed(spark, f"{scratch}/in", [[(u, 1, 1, "pv", 1) for u in range(0, 50)], [(u, 1, 1, "pv", 1) for u in range(50, 100)]],
          BEHAVIOR)
    _run(spark, lambda: enrich_stream.start_enrich_key_counts(
        spark, stream_files(spark, f"{scratch}/in", BEHAVIOR, max_files_per_trigger=1), f"{scratch}/out",
        f"{scratch}/ck", available_now=True))
    got = {r.key: r.cnt for r in enrich_stream.latest_key_counts(spark, f"{scratch}/out").collect()}
    assert got == {f"key-{i}": 10 for i in range(10)}


def test_user_sum_fold_stream_equals_batch(spark, scratch):
    from eventide.plans import messages as batch_messages
    from eventide.streaming import folds

    def msg(off, user, behavior, sec):
        value = f'{{"user_id":{user},"item_id":1,"behavior":"{behavior}","ts":{BASE_S + sec}}}'.encode()
        return ("behavior_events", 0, off, None, None, bytearray(value))
    batches = [[msg(0, 9223372036854775807, "pv", 1), msg(1, 5, "pv", 2)],
               [msg(1, 5, "pv", 2), msg(2, 9223372036854775807, "pv", 3), msg(3, 4, "PV", 4)]]
    rows = [dict(zip(MESSAGE.fieldNames(), r)) for b in batches for r in b]
    _feed(spark, f"{scratch}/in", batches, MESSAGE)
    _run(spark, lambda: folds.start_user_sum_by_type(
        spark, stream_files(spark, f"{scratch}/in", MESSAGE, max_files_per_trigger=1), f"{scratch}/out",
        f"{scratch}/ck", available_now=True))
    got = sorted((r.behavior, int(r.user_id_sum), r.messages) for r in folds.latest_totals(spark, f"{scratch}/out").collect())
    expected = sorted((r.behavior, int(r.user_id_sum), r.messages) for r in batch_messages.user_sum_by_type(
        batch_messages.decode(spark.createDataFrame([tuple(r.values()) for r in rows], MESSAGE))).collect())
    assert got == expected == [("PV", 4, 1), ("pv", 2 * 9223372036854775807 + 5, 3)]


def test_top_n_on_event_time_timer(spark, scratch):
    from eventide.streaming import keyed_timer

    schema = "window_end long, item_id long, view_count long"
    w1, w2, w3 = 300_000, 600_000, 900_000
    batches = [[(w1, 1, 5), (w1, 2, 7), (w1, 3, 7)], [(w1, 4, 1), (w1, 5, 9), (w2, 1, 2)], [(w3, 9, 1)]]
    _feed(spark, f"{scratch}/in", batches, schema)
    from pyspark.sql import types as T
    counts = stream_files(spark, f"{scratch}/in", T._parse_datatype_string(schema), max_files_per_trigger=1)
    _run(spark, lambda: keyed_timer.start_top_n_on_timer(spark, counts, f"{scratch}/out", f"{scratch}/ck", n=4,
                                                         available_now=True))
    out = read_batches(spark, f"{scratch}/out").orderBy("window_end", "rank").collect()
    assert [(r.window_end, r.rank, r.item_id, r.view_count) for r in out if r.window_end == w1] == [
        (w1, 1, 5, 9), (w1, 2, 2, 7), (w1, 3, 3, 7), (w1, 4, 1, 5)]
    assert [(r.item_id, r.view_count) for r in out if r.window_end == w2] == [(1, 2)]


def test_windowed_word_count_and_raw_strings_streams(spark, scratch):
    import datetime as dt

    from eventide.streaming import to_table

    def at(sec):
        return dt.datetime(2026, 3, 2, 0, 0, 0) + dt.timedelta(seconds=sec)

    _feed(spark, f"{scratch}/w", [[(1, at(1), "A a,"), (2, at(4), "a")], [(3, at(6), "a")], [(4, at(30), "z")]], LINE)
    _run(spark, lambda: word_stream.start_windowed_word_count(
        spark, stream_files(spark, f"{scratch}/w", LINE, max_files_per_trigger=1), f"{scratch}/wout",
        f"{scratch}/wck", available_now=True))
    got = sorted((r.window_start.second, r.word, r.cnt) for r in read_batches(spark, f"{scratch}/wout").collect())
    assert got == [(0, "a", 2), (0, "a,", 1), (5, "a", 1)]

    # Made-up message bytes, including an invalid UTF-8 sequence and a repeated position.
    msgs = [[("t", 0, 0, at(1), None, bytearray(b"ok")), ("t", 0, 1, at(2), None, bytearray(b"\xffx"))],
            [("t", 0, 1, at(2), None, bytearray(b"\xffx")), ("t", 0, 2, at(3), None, None)]]
    _feed(spark, f"{scratch}/m", msgs, MESSAGE)
    _run(spark, lambda: to_table.start_raw_strings(
        spark, stream_files(spark, f"{scratch}/m", MESSAGE, max_files_per_trigger=1), f"{scratch}/mout",
        f"{scratch}/mck", available_now=True))
    got = sorted((r.offset, r.value) for r in read_batches(spark, f"{scratch}/mout").collect())
    assert got == [(0, "ok"), (1, "�x"), (2, None)]


def test_student_score_window_join_stream(spark, scratch):
    import datetime as dt

    def at(sec):
        return dt.datetime(2026, 3, 2, 0, 0, 0) + dt.timedelta(seconds=sec)

    _feed(spark, f"{scratch}/st", [[(1, at(1), "11,foo")], [(4, at(12), "11,bar")], [(9, at(60), "99,z")]], ROSTER_LINE)
    _feed(spark, f"{scratch}/sc", [[(2, at(3), "100,math,11,97")], [(3, at(11), "101,math,11,98")],
                                   [(10, at(61), "102,x,99,1")]], ROSTER_LINE)
    _run(spark, lambda: roster_stream.start_student_score_window_join(
        spark, stream_files(spark, f"{scratch}/st", ROSTER_LINE), stream_files(spark, f"{scratch}/sc", ROSTER_LINE),
        f"{scratch}/out", f"{scratch}/ck", available_now=True))
    got = sorted(tuple(r) for r in read_batches(spark, f"{scratch}/out").select("id", "name", "eid", "score").collect())
    assert got == [(11, "bar", 101, 98), (11, "foo", 100, 97), (99, "z", 102, 1)]


def test_poll_snapshots_labels_consecutive_full_polls(spark, scratch):
    from eventide.schemas import BEHAVIOR
    from eventide.sinks.files import write_batch
    from eventide.sources.jdbc import poll_snapshots

    rows = [(1, 2, None, "pv", 3), (1, 2, None, "pv", 3), (4, 5, 6, None, 7)]
    spark.createDataFrame(rows, BEHAVIOR).write.parquet(f"{scratch}/src")
    q = poll_snapshots(spark, lambda: spark.read.parquet(f"{scratch}/src"),
                       lambda df, pid: write_batch(df, f"{scratch}/polls", pid), interval_s=1,
                       checkpoint=f"{scratch}/ck")
    time.sleep(6)
    q.stop()
    polls = read_batches(spark, f"{scratch}/polls")
    ids = sorted({r.poll_id for r in polls.select("poll_id").collect()})
    assert len(ids) >= 2 and ids == list(range(len(ids)))
    for pid in ids:
        got = sorted((tuple(r) for r in polls.where(F.col("poll_id") == pid)
                      .select("user_id", "item_id", "category_id", "behavior", "ts").collect()), key=repr)
        assert got == sorted(rows, key=repr)


def test_additions_sink_keeps_new_counts_only(spark, scratch):
    from eventide.sinks.files import write_additions

    _feed(spark, f"{scratch}/in", [[(1, None, "x y x")], [(2, None, "x")]], LINE)
    _run(spark, lambda: word_stream.start_word_count_changelog(
        spark, stream_files(spark, f"{scratch}/in", LINE, max_files_per_trigger=1), f"{scratch}/out",
        f"{scratch}/ck", available_now=True, write=write_additions))
    rows = sorted((r.batch_id, r.word, r.cnt) for r in read_batches(spark, f"{scratch}/out").collect())
    assert rows == [(0, "x", 2), (0, "y", 1), (1, "x", 3)]


def test_continuous_word_count_equals_batch_across_restart(spark, scratch):
    import os

    from eventide.plans import words as batch_words
    from eventide.sources.tables import read_table

    from .conftest import data_root

    lines = read_table(spark, os.path.join(data_root(), "sf0.01"), "word_lines")
    first, later = lines.where("line_id % 2 = 0"), lines.where("line_id % 2 = 1")
    first.repartition(3).write.parquet(f"{scratch}/in")

    def run():
        _run(spark, lambda: word_stream.start_continuous_word_count(
            spark, stream_files(spark, f"{scratch}/in", LINE, max_files_per_trigger=2), f"{scratch}/out",
            f"{scratch}/ck", available_now=True))

    run()
    later.repartition(3).write.mode("append").parquet(f"{scratch}/in")
    run()
    streamed = {r.word: r.cnt for r in word_stream.latest_counts(spark, f"{scratch}/out").collect()}
    batch = {r.word: r.cnt for r in batch_words.continuous_word_count_final(lines).collect()}
    assert streamed == batch
