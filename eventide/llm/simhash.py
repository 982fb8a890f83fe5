"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit for each of 64 positions, set if more than half of the
text's word shingles have it set in their hash. Texts are linked if their
fingerprints differ in few bits. Of two such fingerprints, one half differs in
at most half as many bits. So each half is looked up in a table of halves,
along with every value within that distance, and the whole distance is checked
on what the table returns. Equal fingerprints are one entry, however many texts
have them.

Defined results for odd input: a null, empty or blank text has the fingerprint
zero and is linked like any other; repeated rows are kept; an empty table gives
an empty result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as a signed number.

    A-Z are lower-cased, and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle_words, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``bits`` (the fingerprint as a bigint) for every row."""
    @F.pandas_udf("bigint")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("bits"))


def link(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of ``id`` whose ``bits`` differ in at most ``max_bits``; a pair may occur twice.

    ``classes`` has a row for each different fingerprint. Each half is looked
    up with all values that differ from it in up to half of ``max_bits``. Of two
    halves, the smaller one looks up the larger one.
    """
    near = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(32), n)]
    halves = classes.select("id", "bits", F.posexplode(F.array(
        F.col("bits").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("bits", 32))).alias("side", "half"))
    looked_up = F.filter(F.transform(F.lit(near).cast("array<bigint>"), lambda mask: F.col("half").bitwiseXOR(mask)),
                         lambda value: value >= F.col("half"))
    a = halves.select(F.col("id").alias("a"), F.col("bits").alias("a_bits"), "side", F.explode(looked_up).alias("half"))
    b = halves.select(F.col("id").alias("b"), F.col("bits").alias("b_bits"), "side", "half")
    close = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= max_bits
    return a.join(b, (a["side"] == b["side"]) & (a["half"] == b["half"]) & (F.col("a") != F.col("b")) & close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest id that can be reached by links.
    """
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("id")).checkpoint()
    components = connected_components(link(classes, max_bits))
    grouped = classes.join(components, classes["id"] == components["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(grouped, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of each group of near-duplicates."""
    others = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def simhash_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))
