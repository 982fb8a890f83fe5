"""Word-count jobs over text lines (line_id, received_at, value) and documents.

Tokens are exploded JVM-side and counted with map-side partial aggregation, so
a hot word is pre-counted in every task before the shuffle. Running counts in
arrival order use the blocked scan of ``operators.arrival``, so even the most
frequent word never gathers whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.text import explode_tokens, explode_tokens_with_position, whitespace_tokens, word_tokens
from eventide.operators.arrival import running_aggregate
from eventide.operators.frequent import frequent_items
from eventide.operators.ranking import top_n_per_group
from eventide.operators.windows import as_timestamps, tumbling_counts
from eventide.sources.tables import read_table

LINE_BLOCK = 1 << 16


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines")


def count_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias("cnt"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """(word, cnt) with word tokens: lower-cased, split on non-word characters."""
    return count_words(explode_tokens(lines, word_tokens(text_col)))


def continuous_word_count_final(lines: DataFrame) -> DataFrame:
    """(word, cnt) with white-space tokens and case kept: the final state of the continuous count."""
    return count_words(explode_tokens(lines, whitespace_tokens("value", lower=False)))


def windowed_word_count(lines: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """(window_start, window_end, word, cnt) over tumbling windows of arrival time, white-space tokens."""
    words = explode_tokens(lines, whitespace_tokens("value"), keep=[F.unix_millis("received_at").alias("_t")])
    return as_timestamps(tumbling_counts(words, ["word"], "_t", size_ms), "window_start", "window_end")


def word_running_totals(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """One row per token occurrence with the word's running count in (line_id, position) order."""
    words = explode_tokens_with_position(lines, whitespace_tokens("value"), keep=["line_id"])
    words = words.withColumn("_one", F.lit(1))
    out = running_aggregate(words, "_one", "running_cnt", F.floor(F.col("line_id") / F.lit(block)),
                            ["line_id", "position"], keys=["word"], how="sum", inclusive=True)
    return out.select("line_id", "position", "word", F.col("running_cnt").cast("long"))


def word_sum_having(lines: DataFrame, total: int = 2) -> DataFrame:
    """Words whose summed count (one per token) equals ``total``."""
    pairs = explode_tokens(lines, word_tokens("value")).withColumn("cnt", F.lit(1))
    summed = pairs.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    return summed.where(F.col("cnt") == total).select("word", F.col("cnt").cast("long"))


def union_filtered_word_counts(lines: DataFrame, above: int = 2) -> DataFrame:
    """Bag union of the counts of even-line and odd-line tables, each filtered to cnt > ``above``."""
    even = word_count(lines.where(F.pmod("line_id", F.lit(2)) == 0)).where(F.col("cnt") > above)
    odd = word_count(lines.where(F.pmod("line_id", F.lit(2)) == 1)).where(F.col("cnt") > above)
    return even.unionAll(odd)


def word_count_changelog(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Changelog of the continuous count with each line its own micro-batch.

    For each (line, word) the count moves from old to new: a retraction
    (false, word, old) unless the word had no count, then (true, word, new).
    Rows are ordered by line, retraction first.
    """
    words = explode_tokens(lines, whitespace_tokens("value", lower=False), keep=["line_id"])
    per_line = words.groupBy("line_id", "word").agg(F.count(F.lit(1)).alias("k"))
    running = running_aggregate(per_line, "k", "new", F.floor(F.col("line_id") / F.lit(block)), ["line_id"],
                                keys=["word"], how="sum", inclusive=True)
    running = running.withColumn("old", F.col("new") - F.col("k"))
    changes = running.select("line_id", "word", F.explode(F.array(
        F.struct(F.lit(0).alias("o"), F.lit(False).alias("is_add"), F.col("old").alias("cnt")),
        F.struct(F.lit(1).alias("o"), F.lit(True).alias("is_add"), F.col("new").alias("cnt")))).alias("c"))
    changes = changes.where(F.col("c.is_add") | (F.col("c.cnt") > 0))
    return (changes.orderBy("line_id", "c.o")
                   .select(F.col("c.is_add").alias("is_add"), "word", F.col("c.cnt").cast("long").alias("cnt")))


def hot_words_hourly(lines: DataFrame, n: int = 4) -> DataFrame:
    """Top ``n`` word tokens per tumbling hour of arrival time, ties by word."""
    words = explode_tokens(lines, word_tokens("value"), keep=[F.unix_millis("received_at").alias("_t")])
    counts = tumbling_counts(words, ["word"], "_t", 3_600_000)
    ranked = top_n_per_group(counts, ["window_start"], [F.col("cnt").desc(), F.col("word")], n)
    return as_timestamps(ranked, "window_start").select(
        F.col("window_start").alias("hour_start"), "rank", "word", "cnt")


# Frequent words: listed when the true count may reach 0.1% of tokens, estimates within 0.05%.
FREQUENT_SUPPORT = 0.001
FREQUENT_ERROR = 0.0005


def frequent_words_approx(lines: DataFrame, support: float = FREQUENT_SUPPORT,
                          error: float = FREQUENT_ERROR) -> DataFrame:
    """Frequent word tokens with approximate counts from mergeable Misra-Gries summaries."""
    words = explode_tokens(lines, word_tokens("value"))
    return frequent_items(words, "word", support, error, out_item="word", out_est="est_cnt")


# ---------------------------------------------------------------------------
# (spark, base_dir) forms.

def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(_lines(spark, base_dir))


def document_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(read_table(spark, base_dir, "documents").select("text"), text_col="text")


def word_count_windowed_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windowed_word_count(_lines(spark, base_dir))


def word_running_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_running_totals(_lines(spark, base_dir))


def word_sum_having_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_sum_having(_lines(spark, base_dir))


def union_filtered_word_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return union_filtered_word_counts(_lines(spark, base_dir))


def continuous_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return continuous_word_count_final(_lines(spark, base_dir))


def word_count_changelog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_changelog(_lines(spark, base_dir))


def hot_words_hourly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_words_hourly(_lines(spark, base_dir))


def frequent_words_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_words_approx(_lines(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named after the raw tables.

_WORD_TOKENS_SQL = """
SELECT line_id, received_at, unnest(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+')) AS word FROM word_lines
"""
# Full Unicode lower-casing maps a word-final capital sigma to 'ς'; the SQL states
# that rule explicitly before lower().
_LOWER_SQL = r"lower(regexp_replace(value, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
_SPACE_TOKENS_SQL = rf"""
SELECT line_id, received_at, unnest(regexp_split_to_array({_LOWER_SQL}, '[ \t\n\r\f\v]+')) AS word FROM word_lines
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({_WORD_TOKENS_SQL}) WHERE word <> '' GROUP BY word"

DOCUMENT_WORD_COUNT_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+')) AS word FROM documents)
SELECT word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY word
"""

CONTINUOUS_WORD_COUNT_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f\v]+')) AS word FROM word_lines)
SELECT word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY word
"""

WORD_COUNT_WINDOWED_STREAM_SQL = f"""
SELECT make_timestamp((epoch_us(received_at) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(received_at) // 5000000) * 5000000 + 5000000) AS window_end,
       word, count(*) AS cnt
FROM ({_SPACE_TOKENS_SQL}) WHERE word <> '' GROUP BY 1, 2, 3
"""

WORD_RUNNING_TOTALS_SQL = rf"""
WITH t AS (SELECT line_id, list_filter(regexp_split_to_array({_LOWER_SQL}, '[ \t\n\r\f\v]+'), lambda x: x <> '') AS toks
           FROM word_lines),
u AS (SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS word FROM t)
SELECT line_id, position, word, count(*) OVER (PARTITION BY word ORDER BY line_id, position) AS running_cnt FROM u
"""

WORD_SUM_HAVING_SQL = f"""
SELECT word, sum(1)::BIGINT AS cnt FROM ({_WORD_TOKENS_SQL}) WHERE word <> '' GROUP BY word HAVING sum(1) = 2
"""

UNION_FILTERED_WORD_COUNTS_SQL = f"""
WITH t AS ({_WORD_TOKENS_SQL})
SELECT word, count(*) AS cnt FROM t WHERE word <> '' AND line_id % 2 = 0 GROUP BY word HAVING count(*) > 2
UNION ALL
SELECT word, count(*) AS cnt FROM t WHERE word <> '' AND line_id % 2 = 1 GROUP BY word HAVING count(*) > 2
"""

HOT_WORDS_HOURLY_SQL = f"""
WITH c AS (SELECT make_timestamp((epoch_us(received_at) // 3600000000) * 3600000000) AS hour_start, word, count(*) AS cnt
           FROM ({_WORD_TOKENS_SQL}) WHERE word <> '' GROUP BY 1, 2),
r AS (SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM c)
SELECT * FROM r WHERE rank <= 4
"""
