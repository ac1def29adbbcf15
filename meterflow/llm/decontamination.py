"""Finding benchmark passages in documents.

A benchmark item is cut into windows of consecutive words; an item with fewer
words is one window.  A document contains a window when the same words stand
side by side in it, and every word inside such a place is hit.

The search is a prefix-filtered join of word shingles.  A window is the set
of its shingles, and as all of them must occur, its rarest shingle alone is a
sufficient prefix.  One pass over the documents counts how often each
benchmark shingle occurs in the corpus; a second looks up only the rarest
ones.  Where one occurs, the window's length and the shingle's position in it
fix the only place the window can have: it must lie inside the document, and
its words are compared there one by one.

The benchmark is the stated side: it is split by item into blocks of bounded
size, and the documents are matched against each block in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import stored, table
from meterflow.llm.words import byte_classes, groups_of_texts, sequences, words_of

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Benchmark text matched in one pass over the documents.  The driver prepares
#: one block at a time, in up to 45 bytes for each of these.
BLOCK_BYTES = 8 << 20

#: Words are runs of digits, letters and all characters beyond ASCII.
CLASSES = byte_classes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]).translate(None, bytes(range(65, 91))))


class Windows(NamedTuple):
    """Windows of benchmark items: their words one after another, where each
    begins, its length, its item, and the shingle it is looked up by."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    shingle_length: np.ndarray


def item_windows(texts: list[str | None], window_words: int, shingle_words: int) -> Windows:
    words = words_of(pa.array(texts, pa.string()), CLASSES)
    counts = np.diff(words.first)
    length = np.minimum(window_words, counts)
    many = np.where(counts > 0, counts - length + 1, 0)
    start = np.repeat(words.first[:-1], many) + _counting(many)
    length, item = np.repeat(length, many), np.repeat(np.arange(len(counts)), many)
    return Windows(words.hashes, start, length, item, np.minimum(length, shingle_words))


def shingles_by_word(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """A shingle's hash for each word that one begins with, and which do.  All
    windows of an item have shingles of the same length."""
    hashes = np.zeros(len(windows.words), dtype=np.uint64)
    begins = np.zeros(len(windows.words), dtype=bool)
    for n in np.unique(windows.shingle_length).tolist():
        runs, own = sequences(windows.words, n), windows.shingle_length == n
        for at in range(int(windows.length[own].max()) - n + 1):
            place = windows.start[own & (windows.length >= at + n)] + at
            hashes[place], begins[place] = runs[place], True
    return hashes, begins


def rarest_shingles(windows: Windows, counts: np.ndarray) -> np.ndarray:
    """For each window the place of its rarest shingle, the first of equally
    rare ones, given how often each word's shingle occurs."""
    best, least = np.zeros(len(windows.start), dtype=np.int64), counts[windows.start]
    for at in range(1, int((windows.length - windows.shingle_length).max(initial=0)) + 1):
        own = np.flatnonzero(windows.length - windows.shingle_length >= at)
        own = own[counts[windows.start[own] + at] < least[own]]
        best[own], least[own] = at, counts[windows.start[own] + at]
    return best


class Lookup:
    """Finds which of some sorted hashes occur, with a small table of bits in
    front that turns most others away."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = np.zeros(1 << 22, dtype=bool)
        self.bits[(keys >> np.uint64(42)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a key, and which key."""
        at = np.flatnonzero(self.bits[(hashes >> np.uint64(42)).astype(np.int64)])
        key = np.searchsorted(self.keys, hashes[at])
        same = key < len(self.keys)
        same[same] = self.keys[key[same]] == hashes[at[same]]
        return at[same], key[same]


def _shingle_counts(documents: DataFrame, keys: np.ndarray, lengths: list[int]) -> np.ndarray:
    """How often each of the sorted ``keys`` occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, total = Lookup(shared.value), np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for _, texts in groups_of_texts(batch.column("text")):
                words = words_of(texts, CLASSES)
                for n in lengths:
                    total += np.bincount(lookup.find(sequences(words.hashes, n))[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["key", "n"])

    counted = documents.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    out = np.zeros(len(keys), dtype=np.int64)
    for row in counted.toLocalIterator():
        out[row.key] = row.n
    return out


def _match_block(documents: DataFrame, items: list, window_words: int, shingle_words: int) -> DataFrame:
    """Hits of one block of items: ``doc_id``, ``n_words``, the hit stretches
    as ``starts`` and ``ends`` in words, and the ``items`` found."""
    windows = item_windows([x.text for x in items], window_words, shingle_words)
    shingles, begins = shingles_by_word(windows)
    keys, key_of = np.unique(shingles[begins], return_inverse=True)
    counts = np.zeros(len(shingles), dtype=np.int64)
    if len(keys):
        counts[begins] = _shingle_counts(documents, keys, np.unique(windows.shingle_length).tolist())[key_of]
    place = rarest_shingles(windows, counts)
    hashes = shingles[windows.start + place]
    window = np.argsort(hashes, kind="stable")
    names = [None if x.item_id is None else str(x.item_id) for x in items]
    shared = documents.sparkSession.sparkContext.broadcast(
        (windows, hashes[window], window, place[window], names)
    )

    def find(texts: pa.Array, lookup: Lookup, ends: np.ndarray) -> Iterator[tuple]:
        windows, _, window, place, names = shared.value
        words = words_of(texts, CLASSES)
        begin, item = [], []
        for n in np.unique(windows.shingle_length).tolist():
            at, key = lookup.find(sequences(words.hashes, n))
            # One row for each window that is looked up by the key found.
            many = ends[key] - key
            at, row = np.repeat(at, many), np.repeat(key, many) + _counting(many)
            own = window[row]
            start, length = at - place[row], windows.length[own]
            fits = (windows.shingle_length[own] == n) & (start >= 0) & (start + length <= len(words.hashes))
            start, own, length = start[fits], own[fits], length[fits]
            fits = words.text[start] == words.text[start + length - 1]
            start, own, length = start[fits], own[fits], length[fits]
            for i in range(int(length.max(initial=0))):
                same = (i >= length) | (
                    words.hashes[np.minimum(start + i, len(words.hashes) - 1)]
                    == windows.words[np.minimum(windows.start[own] + i, len(windows.words) - 1)]
                )
                start, own, length = start[same], own[same], length[same]
            begin.append(np.stack([start, start + length]))
            item.append(windows.item[own])
        spans = np.concatenate(begin, axis=1) if begin else np.zeros((2, 0), np.int64)
        item = np.concatenate(item) if item else np.zeros(0, np.int64)
        text = words.text[spans[0]] if len(item) else item
        hit = set(text.tolist())
        for i, n in enumerate(np.diff(words.first).tolist()):
            if i in hit:
                own = text == i
                pairs = np.unique(spans[:, own] - words.first[i], axis=1)
                found = sorted({names[k] for k in np.unique(item[own]).tolist()} - {None})
                yield n, pairs[0].tolist(), pairs[1].tolist(), found
            else:
                yield n, [], [], []

    schema = pa.schema(
        [("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]
    )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value[1]
        lookup, ends = Lookup(keys), np.searchsorted(keys, keys, side="right")
        for batch in batches:
            for first, texts in groups_of_texts(batch.column("text")):
                columns = list(zip(*find(texts, lookup, ends)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *(pa.array(c, f.type) for c, f in zip(columns, schema))],
                    ["doc_id", *schema.names],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        match, f"doc_id {kind}, n_words long, starts array<long>, ends array<long>, items array<string>"
    )


def _counting(many: np.ndarray) -> np.ndarray:
    """0, 1, ... for each entry of ``many``, one after another."""
    ends = np.cumsum(many)
    return np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - many, many)


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any window found) and ``items`` (ids of the items with a window in
    it, sorted as strings).

    NULL and empty texts have no words and no hits.  An item without words
    matches nothing, one without an id hits words but is not listed, and rows
    that repeat an item count once.  With an empty benchmark nothing is hit.
    """
    items = benchmark.select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    if blocks > 1:
        # Ids may be missing or repeated, so each row gets a number of its own.
        own = F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
        documents = stored(documents.select(own.alias("doc_id"), "text"), "numbered-documents")
    found = [_match_block(documents, items.where(part == i).collect(), window_words, shingle_words) for i in range(blocks)]
    hits = found[0]
    if blocks > 1:
        for more in found[1:]:
            hits = hits.unionByName(more)
        hits = hits.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            *(F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items")),
        )
        hits = hits.withColumn("doc_id", F.col("doc_id.doc_id"))
    # Overlapping stretches count once: each adds what lies beyond the last end.
    covered = F.aggregate(
        F.array_sort(F.arrays_zip("starts", "ends")),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, x: F.struct(
            (a.n + F.greatest(F.lit(0), x.ends - F.greatest(a.end, x.starts))).alias("n"), F.greatest(a.end, x.ends).alias("end")
        ),
        lambda a: a.n,
    )
    return hits.select("doc_id", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.
    Rows without a ``doc_id`` stay: a hit could not be traced to them."""
    hit = benchmark_hits(documents, benchmark, **options).where("n_hit > 0").select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti").select(documents.columns)


def documents_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of which benchmark items."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
