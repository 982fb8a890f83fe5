"""Byte-level BPE encoding in linear time, and decoding.

The vocabulary is a rank file: one base64 token and its rank per line. A text
is cut into pieces by the split pattern. Each piece's bytes are read as Latin-1
characters, so that a trie of all tokens finds the longest one at a position.
The encoder takes that token and steps back where the last two tokens
could not stand side by side after merging. Whether two tokens can is found
once, from the order in which their parts are merged, and remembered.

Defined results for odd input: a null or empty text has no ids; repeated rows
are encoded each on their own; an empty table gives an empty result; columns
other than the id and the text are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOSE_SPACE = re.compile(r" (?:\s|$)").search
CACHED_PIECES = 300_000


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes to rank."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def remember(cache: dict[str, bytes], key: str, ids: bytes) -> bytes:
    """Keep the ids of a short text in a cache of bounded size."""
    if len(key) <= 64:
        if len(cache) >= CACHED_PIECES:
            cache.clear()
        cache[key] = ids
    return ids


class BytePairEncoder:
    """Encodes texts to the ids that greedy lowest-rank merging gives, and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.decimals = {rank: str(rank) for rank in self.tokens}
        self.pattern = pattern
        self.find = regex.compile(pattern).findall
        self.pieces: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.trie = ahocorasick.Automaton()
        #: The longest token that is a proper prefix of each token, or -1.
        self.shorter: dict[int, int] = {}
        halves = {token: self.merge(token, 2) for token in ranks if len(token) > 1}
        # Merging never makes a token whose own bytes merge to something else.
        made = {token for token in ranks if len(token) == 1 or len(halves[token]) == 2}
        #: Of each token, the parts that end (or begin) where it does: the part,
        #: when merging makes it, and when merging uses it up.
        self.tails = {ranks[token]: self._edge(token, halves, 1) for token in made}
        self.heads = {ranks[token]: self._edge(token, halves, 0) for token in made}
        for token in made:
            self.trie.add_word(token.decode("latin-1"), ranks[token])
            prefixes = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[ranks[token]] = next((ranks[p] for p in prefixes if p in made), -1)
        self.trie.make_automaton()
        self.lengths = {rank: len(token) for token, rank in ranks.items()}

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """By the definition: join the adjacent parts of lowest rank while any can be joined."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, halves: dict[bytes, list[bytes]], side: int) -> list[tuple[bytes, int, int]]:
        edge, used = [], len(self.ranks)
        while len(token) > 1:
            edge.append((token, self.ranks[token], used))
            token, used = halves[token][side], self.ranks[token]
        return [*edge, (token, -1, used)]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        It doesn't if a part at the end of the left one and a part at the start
        of the right one can be joined while both are there. Of equal ranks,
        the merge further left comes first.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= 2 * CACHED_PIECES:
                self.pairs.clear()
            ranks = self.ranks
            known = self.pairs[left, right] = not any(
                a + b in ranks and (at := max(ranks[a + b], made_a, made_b)) < used_a and at <= used_b
                for a, made_a, used_a in self.tails[left] for b, made_b, used_b in self.heads[right])
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece.

        The trie finds the longest tokens one after the other. Where one doesn't
        fit its left neighbour, a shorter one takes its place, and the trie goes
        on from there. Where none fits, the neighbour is replaced.
        """
        if data in self.ranks:
            return [self.ranks[data]]
        text, pairs, lengths = data.decode("latin-1"), self.pairs, self.lengths
        ids: list[int] = []
        closed: set[int] = set()  # positions from which no way leads on
        at, left = 0, -1
        ahead = self.trie.iter_long(text)
        while at < len(text):
            last, token = next(ahead)
            end = longest = last + 1
            while True:
                while token >= 0 and (end in closed or left >= 0 and not (
                        fit if (fit := pairs.get((left, token))) is not None else self.fits(left, token))):
                    token = self.shorter[token]
                    end = at + lengths[token] if token >= 0 else at
                if token >= 0:
                    break
                closed.add(at)
                token = ids.pop()
                end, at = at, at - lengths[token]
                left = ids[-1] if ids else -1
                longest = -1
            ids.append(token)
            at, left = end, token
            if end != longest:
                ahead = self.trie.iter_long(text, end)
        return ids

    def encode_pieces(self, text: str) -> bytes:
        """Ids of a text, piece by piece, as 32-bit numbers."""
        ids = []
        for piece in self.find(text):
            known = self.pieces.get(piece)
            if known is None:
                known = remember(self.pieces, piece, array("I", self.encode_piece(piece.encode("utf-8"))).tobytes())
            ids.append(known)
        return b"".join(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without special tokens.

        A space before a character that isn't white space always begins a piece.
        A text in which every space is of this kind is encoded word by word.
        """
        if self.pattern != PATTERN or LOOSE_SPACE(text):
            return array("I", self.encode_pieces(text)).tolist()
        first, *rest = text.split(" ")
        ids = [self.encode_pieces(first)]
        words = self.words
        for word in rest:
            known = words.get(word)
            if known is None:
                known = remember(words, word, self.encode_pieces(" " + word))
            ids.append(known)
        return array("I", b"".join(ids)).tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


_encoders: dict[str, BytePairEncoder] = {}


def encoder_for(vocabulary: bytes) -> BytePairEncoder:
    """The encoder of a rank file's content, built once per Python worker."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _encoders:
        _encoders[key] = BytePairEncoder(read_ranks(vocabulary.splitlines()))
    return _encoders[key]


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``ids`` (array of int) for every row of ``docs``.

    The rank file is read once and broadcast; it has a fixed size of about 1 MB.
    """
    with open(rank_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_for(vocabulary.value)
        for texts in batches:
            yield pd.Series([encoder.encode(text or "") for text in texts], dtype=object)

    return docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col)).alias("ids"))


def decode_ids(encoded: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded`` (binary), the bytes that each row's ids stand for."""
    with open(rank_file, "rb") as file:
        vocabulary = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_for(vocabulary.value)
        for rows in batches:
            yield pd.Series([encoder.decode(ids.tolist()) for ids in rows], dtype=object)

    return encoded.withColumn("decoded", decode(F.col(ids_col)))


def digest_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode its ids, and return only counts and digests of both.

    The ids never leave the task that makes them, so its memory holds one text's ids at a time.
    """
    with open(rank_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(vocabulary.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(encoder.decimals.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).alias("doc_id"), digest(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def byte_bpe_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return digest_texts(spark.read.parquet(table_path(base_dir, "documents")), rank_file)
