r"""Language identification by unigram models over pieces of words.

Every language has a probability for each piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, found by the
forward algorithm; a text's is the product over its words. The piece
probabilities are learned from labelled texts by expectation maximisation, which
also runs over all segmentations.

Words are runs of letters in lower case. Many words are scored together: an
automaton lists all pieces in them, and the sums advance one letter at a time. A
run of more than 32 letters is scored in parts of that length. A letter outside
the vocabulary counts as a piece of fixed small probability.

Defined results for odd input: a null text, or one without a letter, is ``und``
with score 0; repeated rows are predicted each on their own; an empty table gives
an empty result; with nothing to learn from, every text is ``und``; columns other
than the text (and the label, in training) are kept and not looked at.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.tables import table_path

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
#: The training sample: at most so many texts of each language, none longer than so many characters.
SAMPLE_ROWS = 250
SAMPLE_CHARS = 10_000
ROUNDS = 4
#: Added to each piece's expected count.
SMOOTHING = 0.02
UNKNOWN = 1e-8
PART_LETTERS = 32
CACHED_WORDS = 400_000
FOLDS, HELD_OUT = 4, 2

_letters = regex.compile(rf"\p{{L}}{{1,{PART_LETTERS}}}").findall


@dataclass(eq=False)
class Model:
    """``probabilities`` has a row for each of ``pieces`` and a column for each of ``languages``."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray


def read_pieces(vocabulary_file: str) -> list[str]:
    """The vocabulary's pieces of letters, with or without the mark of a word's start."""
    processor = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return [piece for piece in pieces if piece.removeprefix(WORD_START).isalpha() or piece == WORD_START]


def find_pieces(pieces: Sequence[str]) -> tuple[ahocorasick.Automaton, np.ndarray]:
    """An automaton that finds the numbers of all pieces in a text, and the pieces' lengths."""
    automaton = ahocorasick.Automaton()
    for number, piece in enumerate(pieces):
        automaton.add_word(piece, number)
    automaton.make_automaton()
    return automaton, np.array([len(piece) for piece in pieces])


class Lattice:
    """All ways to cut some words into pieces.

    The words stand one after the other, and a position is a place between two
    characters. ``arcs`` has the start, end and number of each piece found, in
    steps of equal distance from the word's start to the piece's end.
    """

    def __init__(self, words: Sequence[str], automaton: ahocorasick.Automaton, sizes: np.ndarray):
        text = "\n".join(WORD_START + word for word in words)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.ends = self.starts + lengths
        self.size = len(text) + 1
        last, number = np.fromiter(automaton.iter(text), np.dtype((np.int64, 2))).reshape(-1, 2).T
        step = last + 1 - np.repeat(self.starts, lengths + 1)[last]
        order = np.argsort(step.astype(np.uint8), kind="stable")
        end, number = last[order] + 1, number[order]
        self.arcs = np.split(np.stack((end - sizes[number], end, number)),
                             np.searchsorted(step[order], np.arange(2, lengths.max() + 1)), axis=1)
        self.reached = [self.starts[lengths >= n] + n for n in range(1, lengths.max() + 1)]

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """For each position, the sum over all segmentations of the word up to it."""
        sums = np.zeros((self.size, probabilities.shape[1]))
        sums[self.starts] = 1
        for reached, (start, end, number) in zip(self.reached, self.arcs):
            sums[reached] = sums[reached - 1] * UNKNOWN
            if len(end):
                first = np.flatnonzero(np.diff(end, prepend=-1))
                sums[end[first]] += np.add.reduceat(sums[start] * probabilities[number], first)
        return sums

    def expected(self, probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the words, which occur ``counts`` times, on average over all segmentations."""
        before = self.forward(probabilities)
        after = np.zeros_like(before)
        after[self.ends] = counts / before[self.ends]
        total = np.zeros_like(probabilities)
        for reached, (start, end, number) in zip(reversed(self.reached), reversed(self.arcs)):
            share = after[end] * probabilities[number]
            np.add.at(total, number, share * before[start])
            np.add.at(after, start, share)
            after[reached - 1] += after[reached] * UNKNOWN
        return total


def train(texts: Sequence[str], languages: Sequence[str], pieces: list[str], rounds: int = ROUNDS) -> Model:
    """Learn piece probabilities for each language from labelled texts."""
    names = sorted(set(languages))
    counts = {name: Counter() for name in names}
    for text, language in zip(texts, languages):
        counts[language].update(_letters(text.lower()))
    words = sorted(set().union(*counts.values()))
    probabilities = np.full((len(pieces), len(names)), 1 / len(pieces))
    if words:
        table = np.array([[counts[name][word] for name in names] for word in words], dtype=float)
        lattice = Lattice(words, *find_pieces(pieces))
        for _ in range(rounds):
            expected = lattice.expected(probabilities, table) + SMOOTHING
            probabilities = expected / expected.sum(axis=0)
    return Model(names, pieces, probabilities)


class Scorer:
    """Log probabilities of texts; those of the first words met are remembered."""

    def __init__(self, model: Model):
        self.model = model
        self.finder = find_pieces(model.pieces)
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(model.languages)))

    def score(self, texts: Sequence[str]) -> tuple[list[str], list[float]]:
        """Most likely language and its probability for each text."""
        words = [_letters(text.lower()) for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        known, table = self.known, self.table
        if new:
            lattice = Lattice(new, *self.finder)
            table = np.concatenate((table, np.log(lattice.forward(self.model.probabilities)[lattice.ends])))
            numbers = dict(zip(new, range(len(known), len(known) + len(new))))
            if len(known) + len(new) <= CACHED_WORDS:
                known.update(numbers)
                self.table = table
            else:
                known = known | numbers
        predicted, scores = [], []
        for found in words:
            if not found or not self.model.languages:
                predicted.append("und")
                scores.append(0.0)
                continue
            odds = table[np.fromiter(map(known.__getitem__, found), np.int64, len(found))].sum(axis=0)
            best = int(odds.argmax())
            predicted.append(self.model.languages[best])
            scores.append(float(1 / np.exp(odds - odds[best]).sum()))
        return predicted, scores


@lru_cache(maxsize=1)
def _scorer(model: Model) -> Scorer:
    """One scorer for each Python process, so that later tasks know the words of earlier ones."""
    return Scorer(model)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the predictions on."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == HELD_OUT


def fit(docs: DataFrame, vocabulary_file: str, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from a sample of the labelled texts (``doc_id, text, lang``) outside the held-out fold."""
    usable = docs.where(F.col("lang").isNotNull() & ~held_out() & (F.char_length("text") <= SAMPLE_CHARS))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_rows).select("doc_id").distinct())
    # Their number is fixed for each language, and languages are few.
    rows = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "lang", "text").collect()
    rows.sort()
    return train([row["text"] for row in rows], [row["lang"] for row in rows], read_pieces(vocabulary_file))


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the prediction's probability. The model's size follows the vocabulary's."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang: string, score: double>")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _scorer(shared.value)
        for texts in batches:
            predicted: list[str] = []
            scores: list[float] = []
            for at in range(0, len(texts), 500):
                for found, total in zip((predicted, scores), scorer.score([text or "" for text in texts[at:at + 500]])):
                    found += total
            yield pd.DataFrame({"lang": predicted, "score": scores})

    return (docs.withColumn("found_language", language(F.col(text_col)))
            .withColumns({"lang_pred": F.col("found_language.lang"), "score": F.col("found_language.score")}).drop("found_language"))


def language_id_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = fit(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
