"""Fingerprints and their groups against comparing every two texts."""

from __future__ import annotations

import random

import pytest
import xxhash
from meterflow.llm import simhash

WORDS = [a + b for a in "ba ce di fo gu ha je ki".split() for b in "lon mar tis ver zun".split()]


def _texts() -> list[str | None]:
    rng = random.Random(8)
    base = [" ".join(rng.choices(WORDS, k=n)) for n in (400, 150, 60, 9, 3, 1)]
    texts = [None, "", " \t", "É É", *base, *base[:2], base[0].upper(), " ".join(rng.choices(WORDS, k=30000))]
    for text in base[:3] * 12:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts


def _fingerprint(text: str | None, n: int) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values: list[int], ids: list[int], bits: int) -> list[int]:
    found = list(ids)
    while True:
        now = [min(found[j] for j, y in enumerate(values) if (x ^ y).bit_count() <= bits) for x in values]
        now = [min(a, b) for a, b in zip(now, found)]
        if now == found:
            return found
        found = now


@pytest.mark.parametrize(("bits", "crowd"), [(4, None), (4, 1), (2, None), (2, 1)])
def test_groups_equal_comparing_all(spark, bits, crowd):
    texts = _texts()
    ids = [1000 - i for i in range(len(texts))]
    rows = [(i, t, "x", 1) for i, t in zip(ids, texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, key int").repartition(5)
    values = [_fingerprint(t, 4) for t in texts]
    expected = {i: (f"{v:016x}", c) for i, v, c in zip(ids, values, _components(values, ids, bits))}
    result = simhash.simhash_components(documents, 4, bits, crowd).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in result} == expected
    assert len({c for _, c in expected.values()}) < len({v for v, _ in expected.values()})


def test_rows_without_an_id_or_with_the_same_one(spark):
    rows = [(None, "a b"), (None, "c d"), (7, "a b"), (7, "e f"), (7, "e f"), (5, "e f")]
    result = simhash.simhash_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.component_id) for r in result.collect()), key=str) == sorted(
        [(None, 7), (None, None), (7, 7), (7, 5), (7, 5), (5, 5)], key=str
    )


def test_no_rows(spark):
    assert simhash.simhash_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize(("count", "bits"), [(1, 4), (2, 4), (3, 4), (4, 4), (3, 8)])
def test_segments_miss_no_pair(count, bits):
    cut = simhash.segments(count, bits)
    assert sum(s.width for s in cut) == 64
    assert sum(s.radius + 1 for s in cut) == bits + 1
