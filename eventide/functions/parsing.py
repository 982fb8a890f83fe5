"""Parsers that turn raw text lines into typed records.

Each parser returns the input rows with an ``_ok`` flag and the parsed fields,
so a job can keep the accepted rows and quarantine the others from one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions import bind_once
from eventide.functions.text import NON_WORD, WHITE_SPACE
from eventide.functions.timefmt import parse_log_time_millis

# ``\z`` is the very end; ``$`` would also match before a last line break.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Bounds of the 64-bit and 32-bit integer types the parsers produce.
BIGINT_MIN, BIGINT_MAX = -(2 ** 63), 2 ** 63 - 1
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_drop_trailing(text, pattern: str) -> Column:
    """Split on ``pattern`` keeping a leading empty token but dropping trailing empty tokens.

    ``pattern`` is one character or character class, or a run of it (``+``). A
    run is only tried from its start, so that long runs take linear time.
    """
    one = pattern.removesuffix("+")
    stripped = F.regexp_replace(_col(text), rf"(?<!{one}){one}++\z", "")
    return F.split(stripped, pattern)


def strict_long(text) -> Column:
    """BIGINT of an optional minus sign and digits only; null otherwise or when out of range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def strict_int(text) -> Column:
    """INT of an optional minus sign and digits only; null otherwise or when out of range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


# ---------------------------------------------------------------------------
# Access log: '<ip> - - <dd/MM/yyyy:HH:mm:ss> <zone> <method> <url> ...'

def parse_access_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_ok`` and the log-event fields to each line.

    The whole line is lower-cased, then split on white-space runs (a leading run
    gives an empty first token, trailing runs give nothing). A line is accepted
    with at least seven tokens whose token 3 is a real 'dd/MM/yyyy:HH:mm:ss'
    time; it is read as UTC and the zone token is kept but not applied.
    """
    tokens = split_drop_trailing(F.lower(F.col(value_col)), WHITE_SPACE)
    parsed = bind_once(lines, "_tok", tokens)
    event_time = parse_log_time_millis(F.get(F.col("_tok"), 3))
    parsed = parsed.withColumn("event_time", event_time)
    ok = (F.size("_tok") >= 7) & F.col("event_time").isNotNull()
    return (parsed
            .withColumn("_ok", F.coalesce(ok, F.lit(False)))
            .withColumn("ip", F.get(F.col("_tok"), 0))
            .withColumn("time_zone", F.get(F.col("_tok"), 4))
            .withColumn("type", F.get(F.col("_tok"), 5))
            .withColumn("url", F.get(F.col("_tok"), 6))
            .drop("_tok"))


LOG_EVENT_COLUMNS = ["line_id", "ip", "event_time", "time_zone", "type", "url"]


# ---------------------------------------------------------------------------
# Behaviour text lines split on non-word characters.

def parse_behavior_words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_skip``, ``_ok`` and behaviour fields to each text line.

    A line is split on runs of non-word characters (leading empty token kept,
    trailing ones dropped). Lines of at most one token are skipped; a line with
    at least five tokens whose tokens 0, 1, 4 are BIGINT and token 2 INT gives a
    record (behavior = token 3); every other line is rejected.
    """
    tok = split_drop_trailing(F.col(value_col), NON_WORD)
    p = bind_once(lines, "_tok", tok)
    p = (p.withColumn("user_id", strict_long(F.get(F.col("_tok"), 0)))
          .withColumn("item_id", strict_long(F.get(F.col("_tok"), 1)))
          .withColumn("category_id", strict_int(F.get(F.col("_tok"), 2)))
          .withColumn("behavior", F.get(F.col("_tok"), 3))
          .withColumn("ts", strict_long(F.get(F.col("_tok"), 4))))
    n = F.size("_tok")
    skip = F.coalesce(n <= 1, F.lit(True))
    ok = (~skip) & (n >= 5) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() \
        & F.col("category_id").isNotNull() & F.col("ts").isNotNull()
    return p.withColumn("_skip", skip).withColumn("_ok", F.coalesce(ok, F.lit(False))).drop("_tok")


# ---------------------------------------------------------------------------
# Roster: comma-separated student 'id,name' and score 'id,subject,sid,score'.

def parse_roster(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Parse student and score lines into one typed table with ``kind`` and ``_ok``.

    A line is lower-cased and split on ','; trailing empty fields are dropped and
    nothing is trimmed. Integer fields must be an optional minus sign and digits.
    """
    def fields(df):
        return bind_once(df, "_f", split_drop_trailing(F.lower(F.col("line")), ","))

    st = fields(students)
    st = st.select(
        "seq", F.lit("student").alias("kind"), "arrived_at", "line",
        strict_long(F.get(F.col("_f"), 0)).alias("id"),
        F.get(F.col("_f"), 1).alias("name"),
        F.lit(None).cast("long").alias("eid"), F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast("long").alias("sid"), F.lit(None).cast("int").alias("score"),
        F.size("_f").alias("_n"))
    st = st.withColumn("_ok", F.coalesce((F.col("_n") >= 2) & F.col("id").isNotNull(), F.lit(False)))

    sc = fields(scores)
    sc = sc.select(
        "seq", F.lit("score").alias("kind"), "arrived_at", "line",
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("name"),
        strict_long(F.get(F.col("_f"), 0)).alias("eid"),
        F.get(F.col("_f"), 1).alias("subject"),
        strict_long(F.get(F.col("_f"), 2)).alias("sid"),
        strict_int(F.get(F.col("_f"), 3)).alias("score"),
        F.size("_f").alias("_n"))
    sc = sc.withColumn("_ok", F.coalesce(
        (F.col("_n") >= 4) & F.col("eid").isNotNull() & F.col("sid").isNotNull() & F.col("score").isNotNull(),
        F.lit(False)))
    return st.unionByName(sc).drop("_n")


ROSTER_COLUMNS = ["seq", "kind", "arrived_at", "id", "name", "eid", "subject", "sid", "score"]
