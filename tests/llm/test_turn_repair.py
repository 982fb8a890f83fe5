"""Turn repair against a search over all edits, on conversations made up for the tests."""

import hashlib
import re
from itertools import product

import numpy as np

from eventide.llm.turn_repair import repair_report

LEGAL = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn int, role string, text string, cost int, audit string"
EMPTY = hashlib.sha256().hexdigest()


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "none")
        seen.add((role, text))
    return found


def search(turns, inserted=3):
    """Cheapest edits by trying all of them."""
    choices = []
    for (role, text), fault in zip(turns, faults(turns)):
        cut = 5 * (fault == "truncated")
        options = [(2, "D", None)]
        if fault in ("none", "truncated"):
            options += [(cut, "K", (role, text))] + [(1 + cut, "R", (new, text)) for new in ("user", "assistant")]
        choices.append(options)
    gaps = [p for n in range(inserted + 1) for p in product(("user", "assistant"), repeat=n)]
    best = None
    for between in product(gaps, repeat=len(turns) + 1):
        if sum(map(len, between)) > inserted:
            continue
        for edits in product(*choices):
            script = [(5, "I", (role, "")) for role in between[0]]
            for edit, new in zip(edits, between[1:]):
                script += [edit, *[(5, "I", (role, "")) for role in new]]
            kept = [turn for _, _, turn in script if turn]
            if LEGAL.fullmatch("".join(role[:1] or "?" for role, _ in kept)):
                found = (sum(c for c, _, _ in script), "".join(i for _, i, _ in script), "\n".join(f"{r}:{t}" for r, t in kept))
                best = min(best or found, found)
    return best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest()


def test_edits_are_the_cheapest_and_least(spark):
    random = np.random.default_rng(5)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "No!", "What", " \t", "Well? \n", "Fine."]
    rows, expected = [], {}
    for conv_id in range(2**53, 2**53 + 70):
        turns = [(roles[random.integers(7)], texts[random.integers(6)]) for _ in range(random.integers(1, 4))]
        numbers = sorted(random.choice(9, len(turns), replace=False).tolist())
        rows += [(conv_id, n, *turn, 7, "x") for n, turn in zip(numbers, turns)]
        names = faults(turns)
        initials = [role[:1] for role, _ in turns]
        expected[conv_id] = (numbers[-1] - numbers[0] + 1 - len(numbers), *[names.count(n) for n in ("blank", "duplicate", "truncated")],
                             sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), *search(turns))
    table = spark.createDataFrame(rows, SCHEMA).orderBy("text")
    assert {r[0]: tuple(r[1:]) for r in repair_report(table, table).collect()} == expected


def test_odd_conversations(spark):
    long = [(1, n, ("assistant", "user")[n % 2], f"{n}.", 0, "") for n in range(1, 3001)]
    odd = [(None, None, None, None, 0, ""), (2, None, "user", "A.", 0, ""), (2, None, "assistant", "B.", 0, ""), (2, 5, "user", "C.", 0, "")]
    table = spark.createDataFrame(long + odd, SCHEMA)
    ids = table.unionByName(spark.createDataFrame([(3, 1, "", "", 0, "")], SCHEMA))
    found = {r[0]: tuple(r[1:]) for r in repair_report(table, ids).collect()}
    said = "\n".join(f"{role}:{text}" for _, _, role, text, *_ in long)
    assert found[1] == (0, 0, 0, 0, 0, 0, "K" * 3000, hashlib.sha256(said.encode()).hexdigest())
    assert found[None] == (0, 1, 0, 0, 0, 2, "D", EMPTY)
    # Turns without a number come first, ordered by role.
    assert found[2] == (0, 0, 0, 0, 1, 3, "DKR", hashlib.sha256(b"user:A.\nassistant:C.").hexdigest())
    assert found[3] == (0, 0, 0, 0, 0, 0, "", EMPTY)
    assert repair_report(table.limit(0), table.limit(0)).count() == 0
