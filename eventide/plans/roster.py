"""Student and score jobs: parsing, latest versions, joins and their totals.

Student line 'id,name'; score line 'id,subject,sid,score' (sid is a student id).
``seq`` is one arrival counter shared by both feeds.

The totals never materialise the student-score join: scores are reduced per
student id first (a map-side partial aggregate), so a student with millions of
scores or a student re-sent millions of times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.parsing import ROSTER_COLUMNS, parse_roster
from eventide.operators.arrival import running_aggregate
from eventide.operators.dedup import latest_per_key
from eventide.operators.windows import tumbling_start
from eventide.sources.tables import read_table

SEQ_BLOCK = 1 << 16


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_roster(read_table(spark, base_dir, "student_lines"), read_table(spark, base_dir, "score_lines"))


def roster_parse(parsed: DataFrame) -> DataFrame:
    """Valid student and score rows as one typed table keyed by seq."""
    return parsed.where("_ok").select(*ROSTER_COLUMNS)


def roster_quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their seq, kind and text."""
    return parsed.where(~F.col("_ok")).select("seq", "kind", "arrived_at", "line")


def students(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("kind") == "student").select("seq", "arrived_at", "id", "name")


def scores(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("kind") == "score").select("seq", "arrived_at", "eid", "subject", "sid", "score")


def latest_student(valid: DataFrame) -> DataFrame:
    """The last-arrived (largest seq) version of each student: id, name, seq."""
    return latest_per_key(students(valid).select("id", "name", "seq"), ["id"], "seq")


def student_score_join(valid: DataFrame) -> DataFrame:
    """Every student version paired with every score of its id: id, name, eid, score."""
    st = students(valid).select("id", "name")
    sc = scores(valid).select("sid", "eid", "score")
    return st.join(sc, st["id"] == sc["sid"]).select("id", "name", "eid", "score")


def latest_score_total(valid: DataFrame) -> DataFrame:
    """Sum of every score whose student exists, each score once (one row; null when none match)."""
    ids = students(valid).select(F.col("id").alias("sid")).distinct()
    matched = scores(valid).join(ids, "sid", "left_semi")
    return matched.agg(F.sum(F.col("score").cast("long")).alias("cnt"))


def plain_score_total(valid: DataFrame) -> DataFrame:
    """Sum of score over the plain join: each score once per version of its student."""
    versions = students(valid).groupBy(F.col("id").alias("sid")).agg(F.count(F.lit(1)).alias("versions"))
    per_sid = scores(valid).groupBy("sid").agg(F.sum(F.col("score").cast("long")).alias("s"))
    return per_sid.join(versions, "sid").agg(F.sum(F.col("s") * F.col("versions")).cast("long").alias("cnt"))


def student_score_totals(valid: DataFrame) -> DataFrame:
    """Per student with scores: latest name, number of scores and their total."""
    per_sid = scores(valid).groupBy(F.col("sid").alias("id")).agg(
        F.count(F.lit(1)).alias("scores"), F.sum(F.col("score").cast("long")).alias("total"))
    return latest_student(valid).join(per_sid, "id").select("id", "name", "scores", "total")


def score_total_changelog(valid: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """The latest-version total as a retract stream, one micro-batch per arriving line.

    A score contributes from the later of its own arrival and its student's
    first arrival. At each arrival that changes the total: (false, old) unless
    there was no total yet, then (true, new). Rows are in arrival order.
    """
    first_seen = students(valid).groupBy(F.col("id").alias("sid")).agg(F.min("seq").alias("first_seq"))
    contrib = (scores(valid).join(first_seen, "sid")
               .select(F.greatest("seq", "first_seq").alias("at"), F.col("score").cast("long").alias("score")))
    steps = contrib.groupBy("at").agg(F.sum("score").alias("delta"), F.count(F.lit(1)).alias("n"))
    blocked = F.floor(F.col("at") / F.lit(block))
    steps = running_aggregate(steps, "delta", "total", blocked, ["at"], how="sum", inclusive=True)
    # Every step carries at least one score, so the first change is the earliest step;
    # its position is a one-row aggregate attached to every step.
    earliest = steps.agg(F.min("at").alias("_first_at")).withColumn("_one", F.lit(1))
    steps = steps.withColumn("_one", F.lit(1)).join(F.broadcast(earliest), "_one").drop("_one")
    first = F.col("at") == F.col("_first_at")
    rows = steps.where(first | (F.col("delta") != 0)).select("at", F.explode(F.array(
        F.struct(F.lit(0).alias("o"), F.lit(False).alias("is_add"), (F.col("total") - F.col("delta")).alias("cnt"),
                 (~first).alias("keep")),
        F.struct(F.lit(1).alias("o"), F.lit(True).alias("is_add"), F.col("total").alias("cnt"),
                 F.lit(True).alias("keep")))).alias("c"))
    return (rows.where("c.keep").orderBy("at", "c.o")
                .select(F.col("c.is_add").alias("is_add"), F.col("c.cnt").cast("long").alias("cnt")))


def student_score_window_join(valid: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Students and scores arriving in the same tumbling window, joined on id = sid."""
    w = tumbling_start(F.unix_millis("arrived_at"), size_ms)
    st = students(valid).select("id", "name", w.alias("w"))
    sc = scores(valid).select("sid", "eid", "score", w.alias("w"))
    return st.join(sc, (st["id"] == sc["sid"]) & (st["w"] == sc["w"])).select("id", "name", "eid", "score")


# ---------------------------------------------------------------------------
# (spark, base_dir) forms.

def roster_parse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster_parse(_parsed(spark, base_dir))


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir).where("_ok")


def latest_student_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_student(_valid(spark, base_dir))


def student_score_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_score_join(_valid(spark, base_dir))


def student_latest_score_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_score_total(_valid(spark, base_dir))


def student_score_plain_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return plain_score_total(_valid(spark, base_dir))


def student_score_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_score_totals(_valid(spark, base_dir))


def student_score_total_changelog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_total_changelog(_valid(spark, base_dir))


def student_score_window_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_score_window_join(_valid(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named after the raw tables.

ROSTER_VALID_SQL = """
WITH s AS (SELECT seq, arrived_at, string_split(regexp_replace(lower(line), ',+$', ''), ',') AS f FROM student_lines),
c AS (SELECT seq, arrived_at, string_split(regexp_replace(lower(line), ',+$', ''), ',') AS f FROM score_lines),
sv AS (SELECT seq, 'student' AS kind, arrived_at,
              CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id, f[2] AS name,
              NULL::BIGINT AS eid, NULL::VARCHAR AS subject, NULL::BIGINT AS sid, NULL::INTEGER AS score, len(f) AS n
       FROM s),
cv AS (SELECT seq, 'score' AS kind, arrived_at, NULL::BIGINT AS id, NULL::VARCHAR AS name,
              CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS eid, f[2] AS subject,
              CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS sid,
              CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS score, len(f) AS n
       FROM c)
SELECT seq, kind, arrived_at, id, name, eid, subject, sid, score FROM sv WHERE n >= 2 AND id IS NOT NULL
UNION ALL
SELECT seq, kind, arrived_at, id, name, eid, subject, sid, score FROM cv
WHERE n >= 4 AND eid IS NOT NULL AND sid IS NOT NULL AND score IS NOT NULL
"""

ROSTER_PARSE_SQL = ROSTER_VALID_SQL

LATEST_STUDENT_SQL = f"""
SELECT id, arg_max(name, seq) AS name, max(seq) AS seq FROM ({ROSTER_VALID_SQL}) WHERE kind = 'student' GROUP BY id
"""

STUDENT_SCORE_JOIN_SQL = f"""
WITH v AS ({ROSTER_VALID_SQL})
SELECT s.id, s.name, c.eid, c.score FROM v s JOIN v c ON s.kind = 'student' AND c.kind = 'score' AND s.id = c.sid
"""

STUDENT_LATEST_SCORE_TOTAL_SQL = f"""
WITH v AS ({ROSTER_VALID_SQL})
SELECT CAST(sum(score) AS BIGINT) AS cnt FROM v c
WHERE kind = 'score' AND sid IN (SELECT id FROM v WHERE kind = 'student')
"""

STUDENT_SCORE_PLAIN_TOTAL_SQL = f"""
SELECT CAST(sum(score) AS BIGINT) AS cnt FROM ({STUDENT_SCORE_JOIN_SQL})
"""

STUDENT_SCORE_TOTALS_SQL = f"""
WITH v AS ({ROSTER_VALID_SQL}),
l AS (SELECT id, arg_max(name, seq) AS name FROM v WHERE kind = 'student' GROUP BY id)
SELECT l.id, l.name, count(*) AS scores, CAST(sum(c.score) AS BIGINT) AS total
FROM l JOIN v c ON c.kind = 'score' AND c.sid = l.id GROUP BY l.id, l.name
"""

STUDENT_SCORE_WINDOW_JOIN_SQL = f"""
WITH v AS ({ROSTER_VALID_SQL})
SELECT s.id, s.name, c.eid, c.score FROM v s JOIN v c
ON s.kind = 'student' AND c.kind = 'score' AND s.id = c.sid
AND epoch_us(s.arrived_at) // 10000000 = epoch_us(c.arrived_at) // 10000000
"""
