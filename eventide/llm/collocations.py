r"""Mine each language's strongest collocations of two and three words.

A phrase scores ``a * a / (l * r)``: how often it occurs, squared, against the
occurrences of the two parts that a cut makes of it, for its weakest cut. A phrase
is dropped if a longer one makes up at least half of its occurrences.

Phrases grow from their prefixes, the best first. No extension of the words (x, y)
can score more than ``f(x y) / f(x)``, so the counts of prefixes bound what may
still be found. A round extends the prefixes whose bound reaches a score, counts
also what may drop the pairs that score so much, and thereby settles every phrase
from that score on. If a language then has fewer than the phrases asked for, the
next round goes down to a lower score, at last to zero.

Tasks number the words of a block of texts and count exactly with integers; Spark
adds up the blocks by the words themselves. Which words and prefixes matter is
sent to the tasks as a bitmap of fixed size. It may let others pass, which costs
time and changes nothing.

Defined results for odd input: a null text is empty; a null language is ``und``;
repeated rows count each time; an empty table gives an empty result; columns
other than the language and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.tables import table_path

MIN_COUNT = 10
KEPT = 2000
DROP_PERCENT = 50
SCALE = 1_000_000
#: Texts that are numbered and counted together, in bytes.
BLOCK_BYTES = 8 << 20
#: Rows that a task hands over at a time.
BATCH_ROWS = 100_000
#: A language's phrases are ranked in so many parts first.
PARTS = 64
#: A bitmap has so many words of 64 bits, as a power of two.
BITMAP_POWER = 20

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_plain = bytes.maketrans(bytes(range(65, 91)) + b"\t" + PIECE_ENDS, bytes(range(97, 123)) + b" " + b"\n" * len(PIECE_ENDS))
#: Number of what stands between two pieces, and of the nothing between two spaces.
BREAK, NOTHING = 0, 1


class Numbers(dict):
    """Gives every new word the next number."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def number_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The different words of some texts, and the texts as their numbers, with breaks between pieces."""
    numbers = Numbers({b"\n": BREAK, b"": NOTHING})
    found = []
    for text in texts:
        text, at = text.translate(_plain), 0
        while at < len(text):
            # Long texts are split in parts, each up to a space.
            end = text.find(b" ", at + BLOCK_BYTES)
            part = text[at:end if end >= 0 else len(text)]
            at += len(part) + 1
            words = part.replace(b"\n", b" \n ").split(b" ")
            found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        found.append(np.array([BREAK], np.int32))
    numbered = np.concatenate(found)
    return list(numbers), numbered[numbered != NOTHING]


def _hashes(language: str, words: list[bytes]) -> np.ndarray:
    """As ``_hash`` does for the words of one language."""
    before = language.encode() + b" "
    return np.array([xxhash.xxh64_intdigest(before + word, 42) for word in words], np.uint64)


def _hash(language: Column, word: Column) -> Column:
    return F.xxhash64(F.concat(language, F.lit(" "), word))


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << np.uint64(1) | first >> np.uint64(63)) ^ second


def _pair_hash(first: Column, second: Column) -> Column:
    return F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63)).bitwiseXOR(second)


def bitmap(hashes: DataFrame, power: int = BITMAP_POWER) -> np.ndarray:
    """Set two bits for each value of the column ``hash``. The size depends on ``power`` only."""
    one = F.lit(1).cast("long")
    bits = F.call_function("shiftleft", one, F.col("hash").bitwiseAND(63).cast("int")).bitwiseOR(
        F.call_function("shiftleft", one, F.shiftright("hash", 6).bitwiseAND(63).cast("int")))
    rows = hashes.groupBy(F.shiftrightunsigned("hash", 64 - power).alias("slot")).agg(F.bit_or(bits).alias("bits")).toArrow()
    table = np.zeros(1 << power, np.int64)
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the bitmap; true for all that are."""
    words = table[hashes >> np.uint64(65 - len(table).bit_length())]
    return (words >> (hashes & np.uint64(63)) & words >> (hashes >> np.uint64(6) & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count(docs: DataFrame, size: int, count: Callable[[str, list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Total counts by ``lang`` and the words ``w1``, ``w2``, ... of phrases of ``size`` words.

    ``count`` returns, for a language's block of numbered texts, an array with
    the numbers of each phrase's words, and the phrases' counts.
    """
    names = [f"w{k + 1}" for k in range(size)]

    def counted(language: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        words, numbered = number_words(texts)
        phrases, counts = count(language, words, numbered)
        table = pa.array(words, pa.binary()).cast(pa.string())
        for at in range(0, len(counts), BATCH_ROWS):
            some = slice(at, at + BATCH_ROWS)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(language, len(counts[some])), *[table.take(pa.array(column[some])) for column in phrases],
                 pa.array(counts[some], pa.int64())], names=["lang", *names, "n"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held = 0
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                waiting.setdefault(language, []).append(text)
                held += len(text)
                if held >= BLOCK_BYTES:
                    yield from chain.from_iterable(counted(*block) for block in waiting.items())
                    waiting, held = {}, 0
        yield from chain.from_iterable(counted(*block) for block in waiting.items())

    return (docs.mapInArrow(blocks, ", ".join(["lang string", *[f"{name} string" for name in names], "n bigint"]))
            .groupBy("lang", *names).agg(F.sum("n").alias("n")))


def _score(a: Column, left: Column, right: Column) -> Column:
    """The score as a whole number, without rounding on the way."""
    a, left, right = (c.cast("decimal(38,0)") for c in (a, left, right))
    return F.call_function("div", SCALE * a * a, left * right)


def count_words(docs: DataFrame) -> DataFrame:
    """Counts by ``lang`` and word ``w1``; the total of all words stands under the empty word."""
    def count(language: str, words: list[bytes], numbered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.bincount(numbered, minlength=len(words))
        counts[NOTHING] = counts[NOTHING + 1:].sum()
        return np.arange(NOTHING, len(words))[None, :], counts[NOTHING:]

    return _count(docs, 1, count)


def count_pairs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Counts of neighbouring words that are both in the bitmap ``frequent``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(language: str, words: list[bytes], numbered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        useful = _contains(shared.value, _hashes(language, words))
        useful[[BREAK, NOTHING]] = False
        mask = useful[numbered]
        at = np.flatnonzero(mask[:-1] & mask[1:])
        pairs, counts = np.unique(numbered[at].astype(np.int64) << 32 | numbered[at + 1], return_counts=True)
        return np.stack((pairs >> 32, pairs & 0xFFFFFFFF)), counts

    return _count(docs, 2, count)


def count_triples(docs: DataFrame, frequent: np.ndarray, prefixes: np.ndarray, suffixes: np.ndarray) -> DataFrame:
    """Counts of three frequent words of which the first two are in ``prefixes`` or the last two in ``suffixes``."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, prefixes, suffixes))

    def count(language: str, words: list[bytes], numbered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        frequent, prefixes, suffixes = shared.value
        hashes = _hashes(language, words)
        useful = _contains(frequent, hashes)
        useful[[BREAK, NOTHING]] = False
        mask, hashes = useful[numbered], hashes[numbered]
        at = np.flatnonzero(mask[:-2] & mask[1:-1] & mask[2:])
        grown = _contains(prefixes, _pair_hashes(hashes[at], hashes[at + 1]))
        grown |= _contains(suffixes, _pair_hashes(hashes[at + 1], hashes[at + 2]))
        at = at[grown]
        pairs, which = np.unique(numbered[at].astype(np.int64) << 32 | numbered[at + 1], return_inverse=True)
        triples, counts = np.unique(which << 32 | numbered[at + 2], return_counts=True)
        pairs = pairs[triples >> 32]
        return np.stack((pairs >> 32, pairs & 0xFFFFFFFF, triples & 0xFFFFFFFF)), counts

    return _count(docs, 3, count)


def _top(phrases: DataFrame, kept: int) -> DataFrame:
    """The first ``kept`` phrases of each language, with their ``rank``.

    Each of many parts of a language gives its own first phrases, so that one task never sorts them all.
    """
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    first = phrases.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= kept)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= kept))


def collocations(docs: DataFrame, kept: int = KEPT, min_count: int = MIN_COUNT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The first ``kept`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts, and ``n``
    the language's number of words. Ties go by count, then by phrase.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = count_words(texts).where((F.col("n") >= min_count) | (F.col("w1") == "")).checkpoint()
    words = counts.where("w1 != ''")
    totals = counts.where("w1 = ''").select("lang", F.col("n").alias("total"))
    frequent = bitmap(words.select(_hash(F.col("lang"), F.col("w1")).alias("hash")))
    count_of = lambda name, count: words.select("lang", F.col("w1").alias(name), F.col("n").alias(count))
    pairs = (count_pairs(texts, frequent).where(F.col("n") >= min_count).withColumnRenamed("n", "a")
             .join(count_of("w1", "l"), ["lang", "w1"]).join(count_of("w2", "r"), ["lang", "w2"])
             .withColumns({"score": _score(F.col("a"), F.col("l"), F.col("r")), "bound": _score(F.col("a"), F.col("a"), F.col("l"))})
             .withColumn("hash", _pair_hash(_hash(F.col("lang"), F.col("w1")), _hash(F.col("lang"), F.col("w2")))).checkpoint())

    settled: list[DataFrame] = []
    open_pairs, depth = pairs, 2 * kept
    while True:
        # Down to the score of the pair of this rank, or to zero if a language has fewer pairs.
        least = (_top(open_pairs.withColumn("phrase", F.concat_ws(" ", "w1", "w2")), depth).groupBy("lang")
                 .agg(F.when(F.count("*") == depth, F.min("score")).otherwise(0).alias("least")).checkpoint())
        frontier = open_pairs.join(least, "lang")
        grown = bitmap(frontier.where("bound >= least").select("hash"))
        checked = bitmap(frontier.where("score >= least").select("hash"))
        found = _survivors(count_triples(texts, frequent, grown, checked).where(F.col("n") >= min_count).withColumnRenamed("n", "a").checkpoint(),
                           frontier.where("score >= least"), pairs, count_of)
        best = _top(found.join(least, "lang").where("score >= least"), kept).checkpoint()
        done = least.join(best.groupBy("lang").count(), "lang", "left").where((F.col("least") == 0) | (F.col("count") >= kept)).select("lang").checkpoint()
        settled.append(best.join(done, "lang", "left_semi"))
        open_pairs = open_pairs.join(done, "lang", "left_anti")
        if open_pairs.isEmpty():
            break
        depth *= 8
    return reduce(DataFrame.unionByName, settled).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _survivors(triples: DataFrame, candidates: DataFrame, pairs: DataFrame, count_of: Callable[[str, str], DataFrame]) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the triples, and of the candidate pairs that no triple drops."""
    inside = (triples.select("lang", "a", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("pair"))
              .groupBy("lang", "pair.w1", "pair.w2").agg(F.max("a").alias("longer")))
    left = (candidates.join(inside, ["lang", "w1", "w2"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < DROP_PERCENT * F.col("a")))
            .select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "l", "r", "score"))
    part = lambda first, second, count: pairs.select("lang", F.col("w1").alias(first), F.col("w2").alias(second), F.col("a").alias(count))
    parts = (triples.join(count_of("w1", "first"), ["lang", "w1"]).join(part("w2", "w3", "after_first"), ["lang", "w2", "w3"])
             .join(part("w1", "w2", "before_last"), ["lang", "w1", "w2"]).join(count_of("w3", "last"), ["lang", "w3"]))
    cuts = [F.struct(_score(F.col("a"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("cut"), F.col(l).alias("l"), F.col(r).alias("r"))
            for k, (l, r) in enumerate([("first", "after_first"), ("before_last", "last")], 1)]
    return left.unionByName(parts.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", F.least(*cuts).alias("weakest"))
                            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(table_path(base_dir, "documents")))
