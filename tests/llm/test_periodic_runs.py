"""Runs against trying every period at every word."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from meterflow.llm.periodic_runs import CommonExtensions, find_runs, periodic_runs, run_digests


def _runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(least, 2 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _text(rng: random.Random) -> list[str]:
    words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.choice([0, 1, 11, 12, 60, 300]))]
    for _ in range(rng.randrange(3)):
        if len(words) > 11:
            a = rng.randrange(len(words))
            p = rng.randrange(1, 2 + (len(words) - a) // 2)
            for i in range(a + p, min(len(words), a + rng.randrange(len(words)))):
                words[i] = words[i - p]
    return words


@pytest.mark.parametrize("least", [2, 12])
def test_runs_of_many_texts_at_once(least):
    rng = random.Random(least)
    for _ in range(300):
        texts = [_text(rng) for _ in range(rng.randrange(1, 6))]
        numbers = [[int(w) for w in words] + [-5 - k] for k, words in enumerate(texts)]
        first = np.cumsum([0, *map(len, numbers)])
        expected = [[k, *run] for k, words in enumerate(texts) for run in _runs(words, least)]
        assert sorted(find_runs(np.concatenate(numbers), first, least).tolist()) == sorted(expected)


def test_common_extensions():
    rng = np.random.default_rng(4)
    words = np.append(np.tile(rng.integers(0, 3, 90), 4), -9)
    extension = CommonExtensions(words, np.zeros(len(words), np.int64))
    i, j = np.array([(a, b) for a in range(0, 361, 7) for b in range(a + 1, 361)]).T
    expected = [next(k for k in range(400) if words[a + k] != words[b + k]) for a, b in zip(i, j)]
    assert extension(i, j).tolist() == expected


def test_documents_and_digests(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "x " * 13, "a\tb  c\n" * 40, "é à " * 7, " ".join(map(str, range(5000))) + " z" * 20000]
    texts += [" ".join(_text(rng)) for _ in range(60)]
    rows = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    plain = {r.doc_id or 0: r for r in periodic_runs(rows).collect()}
    figures = {r.doc_id or 0: r for r in run_digests(periodic_runs(rows)).collect()}
    assert len(figures) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        # Trying all periods of the long text would take too long; its run is known.
        runs = [(5000, 20000, 1)] if len(words) > 20000 else _runs(words, 12)
        repeated = {k for s, n, q in runs for k in range(s + q, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in repeated)
        assert [tuple(r) for r in plain[i].runs] == runs
        assert plain[i].collapsed.encode() == kept
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        longest = (None,) * 4 if best is None else (*best, 1000 * best[1] // best[2])
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        digests = hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()
        assert tuple(figures[i])[1:] == (len(runs), *longest, *digests)


def test_no_rows(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
