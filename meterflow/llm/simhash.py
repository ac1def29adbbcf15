"""Near copies by SimHash fingerprints, found with multi-index hashing.

A document's fingerprint has 64 bits; similar documents differ in few of them.
Documents link at ``most_bits`` differing bits or fewer, and the result is which
documents hang together.

Each fingerprint is cut into segments.  If two differ in few bits, they differ
in very few within at least one segment.  So a table holds every fingerprint
under the value of each of its segments; each asks the table for all values in
a small Hamming ball around its own, and what is found is compared in full.

A table entry with very many fingerprints would give a pair for each two.
There, fingerprints are tied to *centres* instead: two of them differ in at
most ``most_bits`` exactly if some value lies within half of that from both.
Their number grows with the fingerprints, not with the pairs, and no link is
lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.tables import stored, table

BITS = 64
SHINGLE_WORDS = 5
MOST_BITS = 4
SEED = 42
#: Shingles whose bits are counted in one go.
CHUNK = 1 << 15
#: Above this many distinct fingerprints, two wide segments find fewer wrong
#: candidates than three narrow ones save in questions.
MANY_FINGERPRINTS = 1 << 25


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half the hashes of the text's shingles, repeats
    included.  A text with fewer words has one shingle; without words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    counts = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), last[at : at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every document;
    NULL counts as the empty text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = [fingerprint(x.as_py() or b"", shingle_words) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, fingerprint long")


class Segment(NamedTuple):
    """Bits ``low`` to ``low + width`` of a fingerprint, and how many of them
    may differ."""

    number: int
    low: int
    width: int
    radius: int

    @property
    def value(self) -> Column:
        return F.shiftrightunsigned("fingerprint", self.low).bitwiseAND(F.lit((1 << self.width) - 1))

    def key(self, value: Column) -> Column:
        """Segment and value as one number."""
        return value + F.lit(self.number << 32)


def segments(count: int, most_bits: int) -> list[Segment]:
    """``count`` segments of about equal width.

    Two fingerprints that differ in more than the radius within every segment
    differ in at least the sum of all radii plus ``count`` bits, so that sum
    has to be ``most_bits + 1``.
    """
    edges = [BITS * i // count for i in range(count + 1)]
    radii = [(most_bits + 1) // count + (i < (most_bits + 1) % count) - 1 for i in range(count)]
    return [Segment(i, a, b - a, r) for i, (a, b, r) in enumerate(zip(edges, edges[1:], radii))]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def _flips(places: list[int], radius: int) -> Column:
    """All numbers with at most ``radius`` bits set, all at ``places``."""
    chosen = itertools.chain.from_iterable(itertools.combinations(places, r) for r in range(radius + 1))
    return F.expr(f"array({', '.join(f'{_signed(sum(1 << p for p in some))}L' for some in chosen)})")


def _questions(distinct: DataFrame, cut: list[Segment]) -> DataFrame:
    """``fingerprint``, ``key`` and ``flipped`` (bits by which the key's value
    differs from the own one).  Of two different values the smaller asks for
    the larger, so that no pair is found twice in one segment."""
    parts = []
    for s in cut:
        flips = _flips(list(range(s.width)), s.radius)
        around = F.transform(flips, lambda flip: F.col("own").bitwiseXOR(flip))
        larger = F.explode(F.filter(around, lambda value: value >= F.col("own"))).alias("asked")
        asked = distinct.select("fingerprint", s.value.alias("own")).select("fingerprint", "own", larger)
        flipped = F.bit_count(F.col("own").bitwiseXOR(F.col("asked"))).alias("flipped")
        parts.append(asked.select("fingerprint", s.key(F.col("asked")).alias("key"), flipped))
    return reduce(DataFrame.unionByName, parts)


def _links_by_centre(entries: DataFrame, cut: list[Segment], most_bits: int) -> DataFrame:
    """Links between the fingerprints of crowded table entries.

    All that meet under one key share that key's segment once the ``flipped``
    bits are spent; the other bits flipped may make up the rest of half of
    ``most_bits``.  A centre has no more members than its own ball, so no group
    here grows with the data.
    """
    parts = []
    for s in cut:
        others = [p for p in range(BITS) if not s.low <= p < s.low + s.width]
        mask = ((1 << s.width) - 1) << s.low
        value = F.col("key").bitwiseAND(F.lit((1 << 32) - 1))
        moved = F.col("fingerprint").bitwiseAND(F.lit(_signed(~mask % (1 << BITS)))).bitwiseOR(F.shiftleft(value, s.low))
        for flipped in range(min(s.radius, most_bits // 2) + 1):
            own = entries.where((F.shiftright("key", 32) == s.number) & (F.col("flipped") == flipped))
            flips = _flips(others, most_bits // 2 - flipped)
            centre = F.explode(F.transform(flips, lambda flip: F.col("moved").bitwiseXOR(flip))).alias("centre")
            parts.append(own.withColumn("moved", moved).select("fingerprint", centre))
    members = reduce(DataFrame.unionByName, parts).distinct()
    least = members.groupBy("centre").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(least, "centre").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b").distinct()


def close_fingerprints(distinct: DataFrame, most_bits: int, cut: list[Segment], crowd: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint``s
    which differ in ``most_bits`` (2 or 4) or fewer.

    Table entries with more than ``crowd`` fingerprints are linked by centres;
    unless given, that is where listing the centres becomes cheaper.
    """
    if most_bits not in (2, 4):
        raise ValueError("most_bits must be 2 or 4")
    crowd = crowd or sum(comb(BITS, r) for r in range(most_bits // 2 + 1))
    held = distinct.select(F.col("fingerprint").alias("b"), F.explode(F.array(*(s.key(s.value) for s in cut))).alias("key"))
    questions = _questions(distinct, cut)
    crowded = stored(held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).select("key"), "crowded")
    links = []
    if not crowded.isEmpty():
        links.append(_links_by_centre(questions.join(crowded, "key", "left_semi"), cut, most_bits))
        held = held.join(crowded, "key", "left_anti")
    once = (F.col("flipped") > 0) | (F.col("fingerprint") < F.col("b"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= most_bits
    links.append(questions.join(held, "key").where(once & near).select(F.col("fingerprint").alias("a"), "b"))
    return reduce(DataFrame.unionByName, links)


def simhash_components(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, crowd: int | None = None
) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links, itself included.

    Texts without words, and NULL, have fingerprint zero and link like others.
    Every row counts by its text, also where ids repeat.  Rows without an id
    link too, but name no component: without any id, ``component_id`` is NULL.
    """
    described = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(described.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    cut = segments(2 if distinct.count() > MANY_FINGERPRINTS else 3, most_bits)
    known = connected_components(close_fingerprints(distinct, most_bits, cut, crowd))
    placed = distinct.join(known.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.join(placed.groupBy("component").agg(F.min("id").alias("component_id")), "component")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return described.join(named.drop("id"), "fingerprint").select("doc_id", digits, "component_id")


def documents_fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word runs give nearly equal fingerprints."""
    return simhash_components(table(spark, folder, "documents"), shingle_words=4)
