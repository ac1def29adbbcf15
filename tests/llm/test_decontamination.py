"""Benchmark passages against looking for every window in every text."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from meterflow.llm import decontamination

WORDS = [a + b for a in "ba ce di".split() for b in "lon mar tis é".split()]


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        n = min(10, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_hits_do_not_depend_on_the_blocks(spark, block_bytes):
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.choice([1, 2, 3, 9, 10, 30])))) for i in range(40)]
    items += [(None, " ".join(rng.choices(WORDS, k=15))), (3, " ".join(rng.choices(WORDS, k=12))), (41, None), (42, " .,"), items[0]]
    texts = [None, "", "--", " ".join(rng.choices(WORDS, k=20000))]
    for _ in range(30):
        parts = [" ".join(rng.choices(WORDS, k=rng.randrange(12))), rng.choice(items)[1] or "", "Lon, MAR; x1"]
        texts.append("\n".join(rng.sample(parts, 3)))
    # Some rows share an id or have none, and some are equal.
    rows = [(None if i % 7 == 0 else i // 2, t, "x") for i, t in enumerate(texts + texts[-3:])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_hits(documents, benchmark, block_bytes=block_bytes).collect()
    expected = [(i, *_expected(t, items)) for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_the_rarest_shingle_is_the_first_of_equals():
    windows = decontamination.item_windows(["a b c d e f", "a b", None, "a"], 5, 3)
    assert windows.start.tolist() == [0, 1, 6, 8] and windows.length.tolist() == [5, 5, 2, 1]
    shingles, begins = decontamination.shingles_by_word(windows)
    assert begins.tolist() == [True] * 4 + [False] * 2 + [True, False, True]
    counts = np.where(begins, 5, 0)
    counts[[1, 2]] = 2
    assert decontamination.rarest_shingles(windows, counts).tolist() == [1, 0, 0, 0]
    assert len(set(shingles[begins].tolist())) == 6
