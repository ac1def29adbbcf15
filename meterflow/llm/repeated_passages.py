"""Removing passages that occur more than once, by sorting suffixes.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else is removed.  Sorting a suffix for each byte would move hundreds of times
the text, so only some suffixes are sorted:

1. *Anchors.*  A place is an anchor if a hash of the next bytes is the
   smallest within some stretch of places.  Equal strings have equal hashes
   and so the same first anchor, at the same distance from their start.  It
   is enough to compare, around anchors, the strings that belong to them.
2. Strings can only be equal if the bytes right after their anchors are.
   Anchors whose next bytes occur once are dropped after counting hashes.
3. *Sorted runs.*  Each task sorts the suffixes at its remaining anchors and
   sends them front-coded: the length of the prefix shared with the suffix
   before, and the rest.  Suffixes that start alike go to the same partition.
   Of anchors with equal surroundings in one batch only one is sent, since the
   strings of all of them are known to repeat.
4. *Merge.*  A loser tree merges a partition's runs.  It keeps for every
   run's head how long a prefix it shares with the last winner, and compares
   two heads only beyond what they are known to share.
5. Neighbours in the merged order with a long enough common prefix form a
   group, in which the strings that belong to the anchors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import shuffle_partitions, stored, table
from meterflow.llm.words import groups_of_texts, mixed, powers, text_bytes

LENGTH = 400
#: Each stretch of so many places has an anchor.
STRETCH = 256
#: Bytes hashed to choose anchors.
SEED_BYTES = 24
#: Strings compared at a time, and suffixes hashed at a time.
BLOCK_STRINGS = 1 << 22
BLOCK_SUFFIXES = 4096

_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def string_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on."""
    if len(raw) < length:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = powers(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[raw] * power[: len(raw)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * inverse[: len(raw) - length + 1])


def anchors_of(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors in texts that lie one after another in ``raw``, and the first
    and last start of the strings that belong to each.  Texts shorter than
    ``length`` have none, and no string crosses from one text to the next."""
    hashes = string_hashes(raw, SEED_BYTES)
    # A hash and its place in one number: the smallest is the leftmost of equals.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    step = 1
    while step < STRETCH:
        least, step = np.minimum(least[:-step], least[step:]), step * 2
    inside = np.zeros(len(raw) + 1, dtype=np.int64)
    long = np.diff(bounds) >= length
    inside[bounds[:-1][long]] += 1
    inside[bounds[1:][long] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside)[: len(least)])
    owner = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return owner[first], starts[first], starts[last]


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, at least ``known``."""
    low, high = known, min(len(a), len(b))
    step = 16
    while low < high and a[low : low + step] == b[low : low + step]:
        low, step = min(high, low + step), step * 2
    high = min(high, low + step)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def front_coded(suffixes: list[tuple[bytes, bytes, int, int]]) -> bytes:
    """A sorted run of suffixes, each with the bytes before its anchor, its
    document and the place of its anchor."""
    out, last = [], b""
    for suffix, before, document, place in suffixes:
        same = shared_prefix(last, suffix)
        head = np.array([same, len(suffix) - same, len(before), document, place], dtype=np.int64)
        out += [head.tobytes(), suffix[same:], before]
        last = suffix
    return zstandard.compress(b"".join(out), 1)


def read_run(run: bytes) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """The suffixes of a run in order, each with the length of the prefix it
    shares with the one before."""
    data, at, last = zstandard.decompress(run), 0, b""
    while at < len(data):
        same, rest, before, document, place = np.frombuffer(data, np.int64, 5, at).tolist()
        at += 40
        last = last[:same] + data[at : at + rest]
        at += rest
        yield same, last, data[at : at + before], document, place
        at += before


def merge_runs(runs: list[Iterator]) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """Merge sorted runs with a loser tree.

    Each head carries the prefix it shares with the last winner.  Of two heads
    the one that shares more is smaller; only if both share equally much are
    they compared, from there on.  Yields suffixes in order with the prefix
    shared with the one before.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list = [next(run, None) for run in runs] + [None] * (size - len(runs))
    shares = [0] * size
    losers = [-1] * size

    def smaller(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser, whose share is brought up to date."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        same = shared_prefix(x, y, shares[a])
        if x[same : same + 1] > y[same : same + 1]:
            a, b = b, a
        shares[b] = same
        return a, b

    def play(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = smaller(play(2 * node), play(2 * node + 1))
        return winner

    winner = play(1)
    while heads[winner] is not None:
        yield (shares[winner], *heads[winner][1:])
        heads[winner] = next(runs[winner], None)
        shares[winner] = heads[winner][0] if heads[winner] else 0
        node = (winner + size) // 2
        while node:
            winner, losers[node] = smaller(winner, losers[node])
            node //= 2


def narrowed(group: list[tuple[bytes, bytes, int, int]], length: int) -> Iterator[list[tuple[bytes, bytes, int, int]]]:
    """A group of suffixes as several, each with the strings that start within
    a range of distances before the anchors, so that a large group is compared
    in bounded memory.  Strings at different distances never belong together."""
    width = max(1, BLOCK_STRINGS // len(group))
    for near in range(0, STRETCH, width):
        far, part = near + width - 1, []
        for suffix, before, document, place in group:
            lead, rest = min(len(before), far), min(len(suffix), length - near)
            if lead + rest >= length:
                part.append((suffix[:rest], before[len(before) - lead :], document, place))
        if len(part) > 1:
            yield part


def repeated_starts(groups: list[list[tuple[bytes, bytes, int, int]]], length: int) -> np.ndarray:
    """Document, first and last start of the strings that occur at least twice
    in their group of suffixes, one column for each stretch.  Strings belong
    together only at the same distance from their anchor."""
    members = [x for group in groups for x in group]
    sizes = np.array([len(before) + len(suffix) - length + 1 for suffix, before, _, _ in members])
    lead, document, place = (np.array(x, dtype=np.int64) for x in zip(*((len(b), d, p) for _, b, d, p in members)))
    group = np.repeat(np.arange(len(groups)), [len(x) for x in groups])
    own = np.repeat(np.arange(len(members)), sizes)
    within = np.arange(len(own)) - (np.cumsum(sizes) - sizes)[own]
    hashes = []
    for at in range(0, len(members), BLOCK_SUFFIXES):
        raw = np.frombuffer(b"".join(part for suffix, before, _, _ in members[at : at + BLOCK_SUFFIXES] for part in (before, suffix)), dtype=np.uint8)
        strings = sizes[at : at + BLOCK_SUFFIXES]
        # Each surrounding is followed by length - 1 places that reach into the next.
        skipped = np.repeat(np.arange(len(strings)) * (length - 1), strings)
        hashes.append(string_hashes(raw, length)[np.arange(len(skipped)) + skipped])
    keys = np.concatenate(hashes) ^ mixed(((group[own] << 16) + (lead[own] - within)).astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    found = np.flatnonzero(twice)
    new = (np.diff(found, prepend=-2) != 1) | (np.diff(own[found], prepend=-1) != 0)
    begin = found[new]
    end = found[np.append(np.flatnonzero(new)[1:], len(found))[: len(begin)] - 1]
    base = (place - lead)[own[begin]]
    return np.stack([document[own[begin]], base + within[begin], base + within[end]])


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of bytes to remove: ``row_id``, ``start`` and ``end``, which
    may overlap.  ``row_id`` is a whole number; rows that share one have equal
    texts, and count as so many places where the text occurs."""
    ahead = length - STRETCH + 1
    parts = shuffle_partitions(documents.sparkSession)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in groups_of_texts(batch.column("text")):
                raw, bounds = text_bytes(texts)
                if len(raw) < length:
                    continue
                places, first, last = anchors_of(raw, bounds, length)
                owner = np.searchsorted(bounds, places, side="right") - 1
                # Place in the text, and how far the strings' starts lie before it.
                packed = (places - bounds[owner]) << 16 | (places - first) << 8 | (places - last)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row_id").take(pa.array(at + owner)),
                        pa.array(packed),
                        pa.array(string_hashes(raw, ahead)[places].view(np.int64)),
                    ],
                    ["row_id", "anchor", "next"],
                )

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: dict[int, dict] = {}
            repeated = []
            for document, text, anchors in zip(*(batch.column(c) for c in ("row_id", "text", "anchors"))):
                data, document = text.as_py().encode(), document.as_py()
                for packed, following in zip(anchors.values.field(0).to_pylist(), anchors.values.field(1).to_pylist()):
                    place, before, after = packed >> 16, packed >> 8 & 255, packed & 255
                    around = data[place : place - after + length], data[place - before : place]
                    run = runs.setdefault(following % parts, {})
                    # A row lists each place once, so the same place again is that of an equal row.
                    if around in run:
                        repeated += [(d, p - before, p - after) for d, p in (run[around], (document, place))]
                    else:
                        run[around] = document, place
            coded = [front_coded(sorted((*around, *first) for around, first in run.items())) for run in runs.values()]
            known = np.array(sorted(set(repeated)), dtype=np.int64).reshape(-1, 3).T
            # The known stretches go to any one partition, without a run.
            anywhere = int(batch.column("row_id")[0].as_py()) % parts if batch.num_rows else 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*runs, anywhere], pa.int64()),
                    pa.array([*coded, None], pa.binary()),
                    pa.array([None] * len(coded) + [known.tobytes()], pa.binary()),
                ],
                ["part", "run", "known"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = []
        for batch in batches:
            runs += [read_run(run) for run in batch.column("run").drop_null().to_pylist()]
            for known in batch.column("known").drop_null().to_pylist():
                yield _spans(np.frombuffer(known, dtype=np.int64).reshape(3, -1), length)
        groups, held = [[]], 0
        for same, *suffix in merge_runs(runs) if runs else ():
            if same < ahead:
                if held > 1000:
                    yield from compare(groups)
                    groups, held = [], 0
                elif len(groups[-1]) < 2:
                    groups.pop()
                groups.append([])
            groups[-1].append(suffix)
            held += 1
        yield from compare(groups)

    def compare(groups: list[list]) -> Iterator[pa.RecordBatch]:
        large = [group for group in groups if len(group) * STRETCH > BLOCK_STRINGS]
        small = [group for group in groups if 1 < len(group) <= BLOCK_STRINGS // STRETCH]
        if small:
            yield _spans(repeated_starts(small, length), length)
        for group in large:
            for part in narrowed(group, length):
                yield _spans(repeated_starts([part], length), length)

    texts = documents.where("text is not null").select("row_id", "text")
    anchors = stored(texts.mapInArrow(mark, "row_id long, anchor long, next long"), "anchors")
    # Stored, so that the join below can split a start that very many share.
    several = stored(anchors.groupBy("next").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("next"), "repeated-anchors")
    wanted = anchors.join(several, "next").groupBy("row_id").agg(F.collect_set(F.struct("anchor", "next")).alias("anchors"))
    runs = texts.join(wanted, "row_id").select("row_id", "text", "anchors").mapInArrow(sort_runs, "part long, run binary, known binary")
    return runs.repartition(parts, "part").mapInArrow(merge, "row_id long, start long, end long")


def _spans(found: np.ndarray, length: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(found[2] + length)], ["row_id", "start", "end"])


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_bytes``, the removed stretches
    as ``removed`` (structs of ``start`` and ``end``, in order and apart) and
    the remaining bytes as ``kept``.

    NULL counts as empty, and texts shorter than ``length`` stay whole.  What
    remains may end within a character, so it is binary.  ``doc_id`` may be
    NULL or occur several times: rows are told apart by a 64-bit hash of it and
    the text.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    spans = repeated_spans(rows, length).groupBy("row_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = (text.as_py() or "").encode()
                merged: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in merged])
                sizes.append(len(data))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    return (
        rows.join(spans, "row_id", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    )


def documents_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated passages of 400 bytes."""
    cut = remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
