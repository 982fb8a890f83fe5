"""A text quality classifier on learned word and character n-gram vectors.

Every word and every character n-gram in it has a learned vector, found by
hashing into a table of fixed size; so has a word that repeats the one before
it. A text is the average of its vectors, and a softmax layer turns that into
the probability of good quality. The model is trained with numpy by stochastic gradient descent on a bounded sample of
labelled texts, and then scores every whole text.

Defined results for odd input: a null or empty text has no vectors and gets the
score of the bias alone; repeated rows are scored each on their own; an empty
table gives an empty result; of several labels for one document the lowest
counts, and null labels don't; with no labels every score is 0.5. Columns other
than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import table_path

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAM_CHARS = 3
#: Zero vectors that every average includes, so that a few words don't decide alone.
PADDING = 60
#: The training sample: at most so many texts, none longer than so many characters.
SAMPLE_ROWS = 4000
SAMPLE_CHARS = 50_000
FOLDS = 5
THRESHOLD = 0.3
CACHED_WORDS = 300_000


def features(word: str) -> list[int]:
    """Table rows of a word and of its character n-grams, word ends marked."""
    data = f"<{word}>".encode("utf-32-le")  # four bytes a character
    grams = [data[i:i + 4 * NGRAM_CHARS] for i in range(0, len(data) - 4 * NGRAM_CHARS + 1, 4)]
    return [crc32(data) % BUCKETS, *[crc32(gram) % BUCKETS for gram in grams]]


#: Table row of a word that equals the one before it.
REPEATED = crc32(b"<repeated>") % BUCKETS


def repeats(words: list[str]) -> int:
    """How many words equal the one before them."""
    return sum(map(str.__eq__, words, words[1:]))


@dataclass
class Model:
    """``weights`` has, per table row, what its vector adds to the log-odds of good quality."""

    weights: np.ndarray
    bias: float


def train(texts: Sequence[str], labels: Sequence[int], epochs: int = 5, rate: float = 0.5, seed: int = 11) -> Model:
    """Fit the vectors and the softmax layer, one text at a time."""
    if not len(texts):
        return Model(np.zeros(BUCKETS), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype("float32")
    layer, bias = np.zeros((DIMENSIONS, 2), "float32"), np.zeros(2, "float32")
    # As bytes, the rows of all different words take up a fraction of what lists of numbers would.
    known: dict[str, bytes] = {}
    again = np.int32(REPEATED).tobytes()
    bags = []
    for text in texts:
        words = text.split()
        for word in words:
            if word not in known:
                known[word] = np.array(features(word), np.int32).tobytes()
        rows = np.frombuffer(b"".join(map(known.__getitem__, words)) + again * repeats(words), np.int32)
        ids, counts = np.unique(rows, return_counts=True)
        bags.append((ids, (counts / (len(rows) + PADDING)).astype("float32")))
    del known
    truth = np.eye(2, dtype="float32")[np.asarray(labels, dtype=int)]
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for k in random.permutation(len(texts)):
            ids, share = bags[k]
            mean = share @ vectors[ids]
            odds = mean @ layer + bias
            odds = np.exp(odds - odds.max())
            error = (truth[k] - odds / odds.sum()) * np.float32(rate * (1 - done / steps))
            # The more vectors share an average, the less each moves; the root makes up for part of it.
            vectors[ids] += np.outer(share, layer @ error) * np.float32(len(ids) ** 0.5)
            layer += np.outer(mean, error)
            bias += error
            done += 1
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


class Scorer:
    """Scores texts; what a word adds is computed once and remembered."""

    def __init__(self, model: Model):
        self.weights = model.weights.tolist()
        self.bias = model.bias
        #: Real part: the word's sum of weights. Imaginary part: how many they are.
        self.words: dict[str, complex] = {}

    def score(self, text: str) -> float:
        words = text.split()
        new = set(words).difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = set(words)
        for word in new:
            rows = features(word)
            self.words[word] = complex(sum(map(self.weights.__getitem__, rows)), len(rows))
        total = sum(map(self.words.__getitem__, words), 0j)
        again = repeats(words)
        odds = (total.real + again * self.weights[REPEATED]) / (total.imag + again + PADDING) + self.bias
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the classifier on."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Train on a sample of the labelled texts outside the held-out fold.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The sample's ids
    are few enough to broadcast by their fixed number.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .where(F.char_length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "text", "quality").collect())
    rows.sort(key=lambda row: row["doc_id"])
    return train([row["text"] for row in rows], [row["quality"] for row in rows])


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is of good quality. The model has a fixed size."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series([scorer.score(text or "") for text in texts], dtype="float64")

    return docs.withColumn("score", quality(F.col(text_col)))


def keep_good(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return score(row, model).where(F.col("score") >= threshold).select("row.*")


def quality_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and predicted label of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    model = fit(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
