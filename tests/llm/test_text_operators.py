"""Text operators against brute-force versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import byte_bpe, licenses, packing, quality_classifier, quality_rules, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed=5, n=60):
    """Made-up texts: small vocabularies, repeats, odd characters, nulls, blanks and one long text."""
    rnd = random.Random(seed)
    words = ["the", "The", "of", "é", "a|b", "$$$", "x.", "漢字", "end,", "it's", "42", "<|endoftext|>", "ΣΑΣ", "Éa"]
    rows = [rnd.choice([" ", "\n", "  ", " "]).join(rnd.choices(words, k=rnd.randint(1, 90))) for _ in range(n)]
    return [None, "", " \n\t ", "same text", "same text", "w " * 9000, "a" * 3000, *rows]


def frame(spark, rows, extra=True):
    """Documents with repeated rows and extra columns whose names operators use themselves."""
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    return docs.withColumn("words", F.lit(1)).withColumn("score", F.lit("x")) if extra else docs


def test_quality_measures(spark):
    rows = texts()
    for row in quality_rules.judge(frame(spark, rows)).collect():
        text = rows[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_different_windows_of_a_long_text_are_not_repeats(spark):
    # Numbers in order: no three of them occur twice.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4_000_000)), lambda i: i.cast("string")), " ")
    docs = spark.range(1).select(F.lit(0).alias("doc_id"), text.alias("text"))
    assert quality_rules.measure(docs).select("n_repeat_words").first()[0] == 0


def test_quality_filter_agrees_with_verdict_and_keeps_columns(spark):
    docs = frame(spark, texts(8))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    verdict = {r.doc_id for r in quality_rules.judge(docs).where("kept").collect()}
    assert {r.doc_id for r in kept.collect()} == verdict
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_byte_bpe_equals_tiktoken_and_round_trips(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    rows = texts(6)
    with open(rank_file, "rb") as file:
        ranks = byte_bpe.read_ranks(file)
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(frame(spark, rows), rank_file), rank_file).collect()
    assert len(coded) == len(rows)
    for row in coded:
        assert list(row.ids) == expected.encode_ordinary(rows[row.doc_id] or "")
        assert bytes(row.decoded) == (rows[row.doc_id] or "").encode()
    ids = {row.doc_id: row.ids for row in coded}
    for row in byte_bpe.digest_texts(frame(spark, rows), rank_file).collect():
        assert row.n_tokens == len(ids[row.doc_id])
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids[row.doc_id])).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((rows[row.doc_id] or "").encode()).hexdigest()


def test_packing_keeps_every_token_in_full_sequences(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    rows = texts(7)
    pieces = packing.tokenise(frame(spark, rows), vocabulary, sequence_tokens=256)
    packed = packing.pack(pieces, sequence_tokens=256, task_items=20).toPandas()
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = set()
    for doc_id, text in enumerate(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 256):
            part = np.array(ids[k:k + 256], "<u4")
            expected.add((doc_id, k // 256, k, len(part), zlib.crc32(part.tobytes())))
    assert set(packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == expected
    assert len(packed) == len(expected)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 256
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 256) + 1


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, linked):
    """Smallest reachable id of each id, by repeated relabelling."""
    label = {i: i for i in ids}
    while True:
        new = {i: min(label[j] for j in ids if i == j or linked(i, j)) for i in ids}
        if new == label:
            return label
        label = new


def test_simhash_groups(spark):
    rnd = random.Random(2)
    base = [rnd.choices("the of and to in is it was for on".split() + [str(i) for i in range(200)], k=300) for _ in range(12)]
    rows = [None, "", "THE cat", "the cat"]
    for words in base:
        for _ in range(5):
            changed = list(words)
            changed[rnd.randrange(300)] = "new"
            rows.append(" ".join(changed))
    marks = [fingerprint(row) for row in rows]
    label = groups(range(len(rows)), lambda i, j: (marks[i] ^ marks[j]).bit_count() <= 2)
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    assert found == {i: (marks[i], label[i]) for i in range(len(rows))}
    assert len(set(label.values())) < len(rows) - 5
    assert {r.doc_id for r in simhash.keep_first(frame(spark, rows)).collect()} == set(label.values())


def test_different_words_are_encoded_once_for_many_texts(monkeypatch):
    # Made-up texts: odd spaces, marks, letters that change with their case, and a special token's name.
    texts = ["", " a  b\tc\n", "Don't stop, it's 12.5%.., (we'll)", "x <|endoftext|> y", "\u0130stanbul \u00c5NGSTR\u00d6M \u212a e\u0301t\u00e9, \u00c9T\u00c9.",
             "\u4e2d\u6587 \u5b57,  \u039f\u0394\u039f\u03a3,", "foo,, bar.. , x\x85y"] + ["some words, more words."] * 300
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE), encoding="utf-8") as file:
        encoder, encoded = packing.WordEncoder(file.read()), []
    parts = encoder._parts
    monkeypatch.setattr(packing, "CACHED_WORDS", 0)
    monkeypatch.setattr(encoder, "_parts", lambda new: encoded.extend(new) or parts(new))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
    assert found == [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(encoded) == len(set(encoded)) and {"some", "words", "more"} <= set(encoded)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        new = [i]
        for j, d in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
        row = new
    return row[-1]


def test_training_remembers_words_in_little_memory():
    # Made-up texts in which no word occurs twice.
    texts = [" ".join(f"word{text:03}x{number:05}" for number in range(1000)) for text in range(60)]
    tracemalloc.start()
    try:
        quality_classifier.train(texts, [0, 1] * 30, epochs=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30e6


def test_licenses_are_found_inside_texts(spark):
    mit = licenses.TEMPLATES["MIT"][2].replace(", ", ",\n").upper()
    rows = [None, "", "no licence here", "before\nReleased under the MIT license!\nafter", f"some words first {mit} and last", "of the license"]
    found = {r.doc_id: [m.license for m in r.matches] for r in licenses.scan_licenses(frame(spark, rows)).collect()}
    assert found == {0: [], 1: [], 2: [], 3: ["MIT"], 4: ["MIT"], 5: []}


def test_each_licence_text_gets_its_own_name():
    scanner = licenses.Scanner()
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            assert {m["license"] for m in scanner.scan(f"Read me first.\n{text}\nThat is it.")} == {name}, text[:80]


def test_notices_with_added_words_are_found():
    scanner = licenses.Scanner()
    notice = "This work is licensed under the terms of the GNU General Public License, version 3."
    [match] = scanner.scan(f"It is said that this work is good. {notice} More text follows.")
    assert (match["license"], match["start"], match["words"]) == ("GPL-3.0", 8, 15)
    assert round(match["dice"], 2) == 0.88
    scanner = licenses.Scanner({"X": ["a b c d e"]})
    rnd = random.Random(9)
    template = Counter(zip("abcde", "bcde"))
    for _ in range(300):
        words = rnd.choices("abcdex", k=12)
        bigrams = list(zip(words, words[1:]))
        best = max(2 * (Counter(bigrams[i:j]) & template).total() / (j - i + 4) for i in range(11) for j in range(i + 1, 12))
        assert bool(scanner.scan(" ".join(words))) == (best >= 0.8)


def test_reserved_rights_give_way_to_a_licence(spark, scratch):
    bsd = licenses.TEMPLATES["BSD-3-Clause"][-1].replace("the copyright holder nor", "the University nor")
    rows = ["Some text. All rights reserved.", f"Copyright (c) A. Writer. All rights reserved.\n{bsd}", "no licence here"]
    frame(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.license for r in licenses.license_scan_job(spark, scratch).collect()}
    assert found == {0: "All-Rights-Reserved", 1: "BSD-3-Clause", 2: None}


def test_classifier_on_held_out_texts(spark):
    rnd = random.Random(4)
    good = [" ".join(rnd.choices("river stone walks slowly under old trees".split(), k=40)) for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in rnd.choices("river stone walks slowly under old trees".split(), k=40)) for _ in range(150)]
    rows = [x for pair in zip(good, bad) for x in pair]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(0, None)], "doc_id long, quality int")
    docs = frame(spark, [*rows, None, ""], extra=False)
    model = quality_classifier.fit(docs, labels)
    held = quality_classifier.score(docs, model).where(quality_classifier.held_out()).where("doc_id < 300").collect()
    assert len(held) > 30 and all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in held)
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(docs, model).where("doc_id >= 300").collect())
    assert quality_classifier.keep_good(docs, model).columns == docs.columns
