"""Periodic runs against a search by definition; all texts are made up."""

import hashlib
import itertools
import random

import pytest

from tillroll.llm import repeats

SCHEMA = "doc_id long, text string, runs string, collapsed int"


def by_definition(words, wanted):
    """All runs: every period's stretches, less those that a smaller period explains."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start >= q and (start, i + q) not in found:
                    found[start, i + q] = q
                start = i + 1
    return sorted((a, b - a, q) for (a, b), q in found.items() if b - a >= max(wanted.words, wanted.times * q))


def without_repeats(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("wanted", [repeats.Repetition(), repeats.Repetition(2, 2), repeats.Repetition(3, 5)])
def test_runs_equal_their_definition(wanted):
    rng = random.Random(2)
    texts = ["", None, " \n", "a", "a " * 5, "a " * 700, "ab cd " * 300 + "x", "a a a a b " * 60]
    texts += ["".join(t) for n in range(1, 5) for t in itertools.product(["p ", "q "], repeat=2 * n)]
    for _ in range(400):
        words = rng.choices("abcdefgh"[:rng.randrange(1, 9)], k=rng.randrange(60))
        phrase = rng.choices("abcdefgh", k=rng.randrange(1, 9))
        texts.append(" ".join(words + phrase * rng.randrange(6) + phrase[:rng.randrange(9)] + words[::-1]))
    runs, collapsed = repeats.searched(texts, wanted)
    for text, found, short in zip(texts, runs, collapsed, strict=True):
        words = (text or "").split()
        assert found == by_definition(words, wanted), text
        assert short == without_repeats(words, found)
    assert sum(map(bool, runs)) > 100


def test_small_steps_change_nothing(monkeypatch):
    texts = ["one two three " * 40 + "end", "x y " * 9, "a b a b c " * 30]
    whole = repeats.searched(texts, repeats.Repetition())
    monkeypatch.setattr(repeats, "TESTED", 7)
    assert repeats.searched(texts, repeats.Repetition()) == whole


def test_tables(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", 50)
    texts = ["Ünï 漢字\t🙂\x0b" * 5, None, "", "buy now " * 4 + "or never", "plain words only", "wow " * 6]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[5], "x", 1), (5, texts[5], "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in repeats.periodic_passages(table).collect():
        got.setdefault(r.doc_id, []).append((r.n_words, [tuple(x) for x in r.runs], r.collapsed))
    assert got == {
        0: [(15, [(0, 15, 3)], "Ünï 漢字 🙂")], 1: [(0, [], "")], 2: [(0, [], "")],
        3: [(9, [(0, 8, 2)], "buy now or never")], 4: [(3, [], "plain words only")],
        5: [(6, [(0, 6, 1)], "wow")] * 2, None: [(6, [(0, 6, 1)], "wow")]}
    assert repeats.periodic_passages(table.limit(0)).count() == 0


def test_digests(spark):
    table = spark.createDataFrame([(1, "a b " * 5 + "stop " * 10 + "c d e " * 4), (2, None)], "doc_id long, text string")
    none = hashlib.sha256(b"").hexdigest()
    assert sorted(map(tuple, repeats.run_digests(table).collect())) == [
        (1, 3, 20, 12, 3, 4000, hashlib.sha256(b"0,10,2\n10,10,1\n20,12,3\n").hexdigest(), hashlib.sha256(b"a b stop c d e").hexdigest()),
        (2, 0, None, None, None, None, none, none)]
