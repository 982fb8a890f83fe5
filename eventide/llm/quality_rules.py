"""Rule-based text quality with a short-circuit cascade, in column expressions.

Each text gets a few base measures and a verdict. The verdict is the
conjunction of many rules; a text leaves the cascade at the first rule it
fails. Rules are ordered by what a sample says about them: how many texts a
rule rejects per second that it takes. The order changes the time only, never
the verdict.

Defined results for odd input: a null or blank text has no words and fails the
base rule; repeated rows are judged each on their own; an empty table gives an
empty result; input columns other than the id and the text are ignored.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import compute_once
from eventide.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 2000


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, text, words and the base measures of every row.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text. A window is its 64-bit hash and its position.
    Sorting these puts equal windows next to each other, so the time grows as
    n log n in the text's length.
    """
    base = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    base = base.withColumn("words", words_of(F.col("text")))
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    base = base.withColumn("windows", F.sort_array(windows))
    twice = F.filter("windows", lambda w, i: F.coalesce(w["hash"] == F.get("windows", i + 1)["hash"], F.lit(False))
                     | F.coalesce(w["hash"] == F.get("windows", i - 1)["hash"], F.lit(False)))
    base = base.withColumn("starts", F.sort_array(F.transform(twice, lambda w: w["at"])))
    # A window covers three words, or fewer where the next repeated window begins sooner.
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - s, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = base.withColumn("lines", lines)
    return base.select(
        "doc_id", "text", "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"))


def base_failed() -> Column:
    """Too few words, or more than half of the words in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def default_rules() -> dict[str, Column]:
    """Name to the condition that rejects a text, over the columns of ``measure``."""
    text, n_words = F.col("text"), F.col("n_words")
    letters = F.char_length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    capitals = F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    return {
        "symbols": 10 * F.col("n_symbols") > n_words,
        "word_length": (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 15 * n_words),
        "repeated_lines": 10 * F.col("n_dup_lines") > 7 * F.col("n_lines"),
        "few_letters": 2 * letters < F.col("word_chars"),
        "shouting": 2 * capitals > F.greatest(letters, F.lit(1)),
        "exclamations": 5 * F.char_length(F.regexp_replace(text, "[^!]+", "")) > n_words,
    }


def order_rules(docs: DataFrame, rules: Mapping[str, Column], text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejected texts per second, best first, measured on a sample.

    The sample holds about ``sample_rows`` rows from all partitions. It only
    sets the order of the rules.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = measure(docs.sample(fraction, seed=7), text_col, text_col).checkpoint()

    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    timed(F.lit(False))
    idle = min(timed(F.lit(False))[0] for _ in range(2))
    rate = {}
    for name, condition in rules.items():
        runs = [timed(condition) for _ in range(2)]
        rate[name] = runs[0][1] / max(min(seconds for seconds, _ in runs) - idle, 1e-3)
    return sorted(rules, key=lambda name: (-rate[name], name))


def judge(docs: DataFrame, rules: Mapping[str, Column] | None = None,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, the base measures, ``base_failed`` and ``kept`` per row.

    The cascade is one conditional expression: a rule is evaluated only for
    texts that passed every rule before it.
    """
    rules = default_rules() if rules is None else rules
    measured = measure(docs, id_col, text_col)
    names = order_rules(docs, rules, text_col)
    kept = F.when(F.col("base_failed"), False)
    for name in names:
        kept = kept.when(rules[name], False)
    return measured.withColumn("base_failed", base_failed()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        compute_once(kept.otherwise(True)).alias("kept"))


def keep_good(docs: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes the base rule and every other rule."""
    columns = docs.columns
    rules = default_rules() if rules is None else rules
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "text")
    measured = measure(whole, "row", "text")
    names = order_rules(docs, rules)
    failed = F.when(base_failed(), True)
    for name in names:
        failed = failed.when(rules[name], True)
    return measured.select("doc_id", compute_once(failed.otherwise(False)).alias("failed")).where("not failed").select("doc_id.*")


def quality_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(spark.read.parquet(table_path(base_dir, "documents")))
