"""Language identification and collocations against brute force, on texts made up for the tests."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm import collocations, language_id


def pieces_sum(word, table):
    """Sum over all segmentations, piece by piece."""
    if not word:
        return 1.0
    known = sum(table.get(word[:n], 0.0) * pieces_sum(word[n:], table) for n in range(1, len(word) + 1))
    return known + language_id.UNKNOWN * pieces_sum(word[1:], table)


def test_word_probability_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "▁ab", "c"]
    probabilities = np.random.default_rng(3).dirichlet(np.ones(len(pieces)), 2).T
    words = ["a", "abab", "bcba", "xa", "aaaaaaa", "é"]
    lattice = language_id.Lattice(words, *language_id.find_pieces(pieces))
    found = lattice.forward(probabilities)[lattice.ends]
    for k in range(2):
        table = dict(zip(pieces, probabilities[:, k]))
        assert found[:, k] == pytest.approx([pieces_sum("▁" + word, table) for word in words])
    # Expected pieces cover every letter that no unknown piece takes.
    expected = lattice.expected(probabilities, np.ones((len(words), 2)))
    assert (expected.T @ [len(p) for p in pieces] <= sum(map(len, words)) + len(words) + 1e-9).all()


def test_languages_are_told_apart(spark):
    random = np.random.default_rng(1)
    syllables = {"x": ["ka", "lo", "mi"], "y": ["est", "ung", "lich"]}
    rows = []
    for doc_id in range(400):
        lang = "xy"[doc_id % 2]
        rows.append((doc_id, " ".join("".join(random.choice(syllables[lang], 3)) for _ in range(12)), lang, "s"))
    odd = [(1000, None, "x", "s"), (1001, "", "x", "s"), (1002, "12 !²", "y", "s"), (1003, "kalomi" * 5000, None, "s"), (1003, "kalomi" * 5000, None, "s")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, found string")
    model = language_id.fit(docs, os.path.join(os.environ["TOKENIZER_DIR"], language_id.VOCABULARY_FILE), sample_rows=50)
    assert model.languages == ["x", "y"]
    found = [(r.doc_id, r.lang_pred, r.score) for r in language_id.predict(docs, model).collect()]
    assert len(found) == len(docs.collect())
    assert all(lang == "xy"[doc_id % 2] and score > 0.9 for doc_id, lang, score in found if doc_id < 1000)
    assert sorted(row[:2] for row in found if row[0] >= 1000) == [(1000, "und"), (1001, "und"), (1002, "und"), (1003, "x"), (1003, "x")]
    assert language_id.predict(docs.limit(0), model).count() == 0


def strongest(rows, kept, min_count):
    """All phrases of every language, counted and ranked at once."""
    counts, found = {}, []
    for lang, text in rows:
        table = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for n in (1, 2, 3):
                table.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, table in counts.items():
        total = sum(c for phrase, c in table.items() if len(phrase) == 1)
        phrases = []
        for phrase, a in table.items():
            if len(phrase) == 1 or a < min_count:
                continue
            if len(phrase) == 2 and any(100 * c >= 50 * a and c >= min_count and phrase in (longer[:2], longer[1:])
                                        for longer, c in table.items() if len(longer) == 3):
                continue
            score, _, l, r = min((1_000_000 * a * a // (table[phrase[:k]] * table[phrase[k:]]), k, table[phrase[:k]], table[phrase[k:]])
                                 for k in range(1, len(phrase)))
            phrases.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:kept], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(found)


@pytest.mark.parametrize("kept", [3, 40, 5000])
def test_collocations_equal_brute_force(spark, kept):
    random = np.random.default_rng(kept)
    words = ["Of", "the", "in", "new", "york", "City", "é", "ﬁ", "a", "b", "c", "d", "x|y", "\x00"]
    share = 1 / np.arange(1, len(words) + 1)
    rows = []
    for k in range(300):
        chosen = list(random.choice(words, 40, p=share / share.sum())) + ["new", "york", "city"] * (k % 2)
        text = "".join(word + str(random.choice([" ", "  ", "\t", ", ", "\n", "."], p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05])) for word in chosen)
        rows.append((["en", "fr", None][k % 3], text))
    rows += [("en", None), ("en", ""), ("de", "..."), ("en", rows[0][1]), ("en", rows[0][1])]
    docs = spark.createDataFrame([(k, *row, 1) for k, row in enumerate(rows)], "doc_id long, lang string, text string, n long")
    found = collocations.collocations(docs.repartition(3), kept=kept, min_count=4)
    assert sorted(map(tuple, found.collect())) == strongest(rows, kept, 4)
    assert kept > 3 or collocations.collocations(docs.limit(0)).count() == 0
