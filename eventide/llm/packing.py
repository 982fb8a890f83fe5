"""Tokenise documents and pack them into training sequences of fixed length.

Each document becomes its token ids and an end id. Only documents longer than a
sequence are cut. Packing is best fit in several rounds: every task packs its
own pieces, largest first, into the fullest sequence with room. Sequences that
are nearly full are done. The others go on as items of the next round, in which
fewer tasks see more of them together. A sequence travels as one row with its
pieces, so rows stay small and no task ever holds more than a fixed number.

Defined results for odd input: a null or empty text is one piece that holds
only the end id; repeated rows are packed each on their own; an empty table
gives an empty result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from eventide.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
#: A sequence with at most this many free places is done.
SLACK_TOKENS = 8
#: Sequences that one task packs at a time.
TASK_ITEMS = 20_000
CACHED_WORDS = 400_000
#: Bytes of text whose words are encoded together.
BYTES_AT_ONCE = 1 << 23
#: Below this, letters are lower-cased and composed alike in every version of Unicode.
LATIN_END = "\u0250"
PIECE = "struct<doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint>"


#: How the vocabulary splits a word, and what it writes for each byte but a space: printable Latin-1 characters stand for themselves.
_split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
_unprintable = {byte: chr(256 + n) for n, byte in enumerate([*range(33), *range(127, 161), 173])}
_written = "".join(_unprintable.get(byte, chr(byte)) if byte != 32 else " " for byte in range(256))
_letters_only = re.compile(f"[{''.join(filter(str.isalpha, map(chr, range(ord(LATIN_END)))))}]+").fullmatch


class WordEncoder:
    """Encodes texts with a vocabulary that ignores case and white space.

    No token of it spans white space, or a letter and a punctuation mark. So Arrow
    splits many texts at once and numbers their different words. Each of these is
    encoded once, in lower case, and remembered as little-endian unsigned 32-bit
    ids. When enough words are remembered, the ids of further ones are kept for one
    call only: the frequent words come early.
    """

    def __init__(self, vocabulary: str):
        self.words: dict[str, bytes] = {"": b""}
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Of parts that are split already, the last token of each is known by its ending.
        self.parts = Tokenizer(self.tokenizer.model)
        self.parts.pre_tokenizer = WhitespaceSplit()
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        ending = self.tokenizer.model.end_of_word_suffix
        self.last[[token for part, token in self.parts.get_vocab().items() if part.endswith(ending)]] = True

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """The ids of each text. None may be null."""
        split = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        words, edges = split.flatten().dictionary_encode(), np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
        del split  # as large as the texts
        different = pc.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), " ")
        ids = pa.array(self._encoded(different[0].as_py().split(" ")), pa.large_binary())
        _, places, data = ids.take(words.indices).buffers()
        places = np.frombuffer(places, np.int64)[edges].tolist()
        data = memoryview(data or b"")
        encoded = [data[start:end] for start, end in zip(places, places[1:])]
        for special in self.special:
            for at in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)).tolist():
                encoded[at] = memoryview(self._whole(texts[at].as_py()))
        return encoded

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of different words."""
        ids = list(map(self.words.get, words))
        new = [at for at, known in enumerate(ids) if known is None]
        lower = " ".join([words[at] for at in new]).lower().split(" ")
        stems = [word[:-1] if word.endswith((",", ".")) else word for word in lower]
        letters = [_letters_only(stem) is not None for stem in stems]
        split = {word: _split(word) for word, plain in zip(lower, letters) if not plain and word.isprintable() and max(word, default="") < LATIN_END}
        wanted = {stem for stem, plain in zip(stems, letters) if plain}.union(",.", *split.values()).difference(self.words)
        made = dict(zip(wanted, self._parts(list(wanted))))
        for at, word, stem, plain in zip(new, lower, stems, letters):
            if plain:
                known = made.get(stem) or self.words[stem]
                if stem is not word:
                    known += made.get(word[-1]) or self.words[word[-1]]
            elif word in split:
                known = b"".join([made.get(part) or self.words[part] for part in split[word]])
            else:
                known = self._whole(words[at])
            ids[at] = made[words[at]] = known
        if len(self.words) + len(made) <= CACHED_WORDS:
            self.words.update(made)
        return ids

    def _parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, all encoded in one call."""
        text = codecs.charmap_decode(" ".join(parts).encode("utf-8"), "strict", _written)[0]
        ids = np.array(self.parts.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        ids = ids.tobytes()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


_encoders: dict[int, WordEncoder] = {}


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, about ``BYTES_AT_ONCE`` at a time."""
    ends, start = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)), 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def tokenise(docs: DataFrame, vocabulary_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
             end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    The vocabulary file is read once and broadcast; it has a fixed size of a few MB.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * sequence_tokens

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash(vocabulary.value)
        if key not in _encoders:
            _encoders[key] = WordEncoder(vocabulary.value)
        for batch in batches:
            rows, found = 0, []
            for texts in _slices(batch.column("text").fill_null("")):
                for row, ids in enumerate(_encoders[key].encode(texts), rows):
                    ids = b"".join((ids, end))
                    for k, at in enumerate(range(0, len(ids), step)):
                        part = ids[at:at + step]
                        found.append((row, k, k * sequence_tokens, len(part) // 4, zlib.crc32(part)))
                rows += len(texts)
            row, piece, *numbers = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, numbers)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def best_fit(sizes: np.ndarray, room: int) -> list[list[int]]:
    """Put items, largest first, into the fullest bin that has room for them.

    ``free`` has a bit for each number of free places that some bin has, so that
    the fullest fitting bin is the lowest set bit from the item's size up.
    """
    bins: list[list[int]] = []
    by_free: dict[int, list[int]] = {}
    free = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            which = by_free[left].pop()
            if not by_free[left]:
                free ^= 1 << left
            bins[which].append(item)
        else:
            left, which = room, len(bins)
            bins.append([item])
        left -= size
        if left:
            by_free.setdefault(left, []).append(which)
            free |= 1 << left
    return bins


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, slack: int = SLACK_TOKENS,
         task_items: int = TASK_ITEMS, fan_in: int = 8) -> DataFrame:
    """Return the pieces with ``sequence_id`` and their ``offset`` in the sequence.

    ``pieces`` has the columns of ``tokenise``. Rounds go on, each with fewer
    tasks, until one task could take all that is left, or tasks as large as
    allowed no longer save sequences.
    """
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def packed(rows: pd.DataFrame) -> pd.DataFrame:
            groups = best_fit(rows["used"].to_numpy(), sequence_tokens)
            held, used = rows["held"].tolist(), rows["used"].to_numpy()
            return pd.DataFrame({"used": [int(used[g].sum()) for g in groups],
                                 "held": [[piece for item in g for piece in held[item]] for g in groups]})
        waiting: list[pd.DataFrame] = []
        for rows in batches:
            waiting.append(rows)
            if sum(map(len, waiting)) >= task_items:
                done = packed(pd.concat(waiting, ignore_index=True))
                full = done["used"] >= sequence_tokens - slack
                yield done[full]
                rest = done[~full]
                # Sequences that hardly gained anything make way for new ones.
                if 2 * len(rest) > task_items:
                    yield rest
                    rest = rest.iloc[:0]
                waiting = [rest]
        if any(map(len, waiting)):
            yield packed(pd.concat(waiting, ignore_index=True))

    kind = f"used bigint, held array<{PIECE}>"
    items = pieces.select(F.col("length").alias("used"),
                          F.array(F.struct("doc_id", "piece", "start", "length", "ids_crc32")).alias("held"))
    finished: list[DataFrame] = []
    tasks, before = None, None
    while True:
        bins = items.mapInPandas(merge, kind).checkpoint()
        full = F.col("used") >= sequence_tokens - slack
        finished.append(bins.where(full))
        items = bins.where(~full)
        left = items.count()
        if tasks is None:
            tasks = max(bins.rdd.getNumPartitions(), 1)
        least = max(1, -(-left // task_items))
        if left < 2 or tasks == 1 or (tasks <= least and before is not None and left > 0.99 * before):
            break
        tasks, before = max(least, tasks // fan_in), left
        items = items.repartition(tasks, F.xxhash64(F.col("held")[0]["doc_id"], F.col("held")[0]["piece"], F.lit(tasks)))
    sequences = items
    for part in finished:
        sequences = sequences.unionByName(part)
    sequences = sequences.withColumn("sequence_id", F.monotonically_increasing_id())
    # Where each piece begins: the lengths before it in its sequence.
    ends = F.aggregate("held", F.array(F.lit(0).cast("long")),
                       lambda at, piece: F.array_append(at, F.element_at(at, -1) + piece["length"]))
    return (sequences.select("sequence_id", F.inline(F.arrays_zip(F.col("held"), F.slice(ends, 1, F.size("held")).alias("offset"))))
            .select("held.*", "sequence_id", "offset"))


def packing_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    vocabulary_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack(tokenise(spark.read.parquet(table_path(base_dir, "documents")), vocabulary_file))
