"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents link when their sets of n-grams are similar enough; the result is
which documents hang together.  The join works on distinct sets, so exact
copies take part once, and on n-grams in order of rarity:

1. *Prefix.*  Two sets can only be similar if they share one of the few rarest
   n-grams of each, so only those are joined.  Rarity comes from counts over
   all documents in a table of fixed size; where n-grams share a counter the
   order is less sharp, but any order that is the same for all gives the same
   result.
2. *Length and position.*  Sizes and the places of the shared n-gram in both
   orders bound the overlap from above.
3. *Suffix.*  Each set has a row of bits that each of its n-grams flips.  Two
   sets differ in at least as many n-grams as in bits.
4. *Verification.*  Pairs that pass are compared in full, once.

Large groups of near copies would give a pair for each two members.  So the
members of an n-gram's group are first compared only with its leader, the one
with the fewest rarer n-grams.  What this leaves apart is then paired with
the group, but nothing within a component that is already known.  Most groups
are small and meet by chance: few of their pairs pass the second filter, so
only those get their rows of bits.  Large groups are compared in place.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.tables import stored, table
from meterflow.llm.words import ByteClasses, byte_classes, groups_of_texts, mixed, sequences, words_of

SHINGLE_WORDS = 5
#: Least similarity in percent, whole so that the limit is exact.
PERCENT = 80
#: Counters of the rarity table, as a power of two.
RARITY_BITS = 20
#: Longs in the row of bits of a set with up to ``64 * SIGNATURE_LONGS``
#: n-grams; larger sets get twice as many for each doubling.
SIGNATURE_LONGS = 8
#: Words are whatever ASCII white space separates.
CLASSES = byte_classes(b" \t\n\v\f\r")
#: The same words with other hashes.  Sets count as equal if they are by both,
#: which makes 128 bits; 64 would confuse some among billions of documents.
OTHER_CLASSES = byte_classes(b" \t\n\v\f\r", seed=7)
#: Rarity level up to which one task takes all documents with an n-gram: those
#: of 16 average counters.
WHOLE_LEVEL = 16

#: Text that a worker turns into n-grams in one go.
GROUP_BYTES = 1 << 18
#: Sets of an n-gram's group up to which its pairs are listed before their bits
#: are looked up; at worst half as many pairs as this for each set.
LISTED_SETS = 32
#: Sets of one n-gram's group that are paired in one go.
BLOCK_SETS = 1024


def _counter(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


class Sets(NamedTuple):
    """Distinct n-grams of some texts, sorted within each text, and where each
    text's begin (one entry more than texts)."""

    ngrams: np.ndarray
    first: np.ndarray


def ngram_sets(texts: pa.Array, shingle_words: int, rarity: np.ndarray, classes: ByteClasses = CLASSES) -> Sets:
    """The n-grams of each text as 64-bit numbers that sort by rarity: the
    level of their counter, then 58 bits of their hash."""
    words = words_of(texts, classes)
    runs = sequences(words.hashes, shingle_words)
    counts = np.diff(words.first)
    lengths = np.where(counts >= shingle_words, counts - shingle_words + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(lengths)))
    ngrams = np.zeros(int(first[-1]), dtype=np.uint64)
    for a, n, at, k in zip(words.first.tolist(), counts.tolist(), first.tolist(), lengths.tolist()):
        if k:
            ngrams[at : at + k] = runs[a : a + k] if n >= shingle_words else sequences(words.hashes[a : a + n], n)
    ngrams = rarity[_counter(ngrams)] << np.uint64(58) | ngrams >> np.uint64(6)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        ngrams[a:b].sort()
    new = np.ones(len(ngrams), dtype=bool)
    new[1:] = ngrams[1:] != ngrams[:-1]
    new[first[:-1][lengths > 0]] = True
    return Sets(ngrams[new], np.concatenate(([0], np.cumsum(new)))[first])


def set_sums(sets: Sets) -> np.ndarray:
    """A 64-bit number for each set, whatever the order of its n-grams."""
    sums = np.zeros(len(sets.ngrams) + 1, dtype=np.uint64)
    np.cumsum(mixed(sets.ngrams), out=sums[1:])
    return sums[sets.first[1:]] - sums[sets.first[:-1]]


def combined_tables(tables: DataFrame, length: int, combine: np.ufunc) -> np.ndarray:
    """One table from many of ``length`` numbers, which arrive as ``slice`` and
    ``counts`` and are combined as they come."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), dtype=np.int64)
                total[part] = combine(total[part], counts) if part in total else counts.copy()
        parts = [x.tobytes() for x in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(parts, pa.binary())], _SLICES)

    out = np.zeros((SLICES, length // SLICES), dtype=np.int64)
    for row in tables.repartition(SLICES, "slice").mapInArrow(add, "slice int, counts binary").collect():
        out[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return out.reshape(-1)


SLICES = 16
_SLICES = ["slice", "counts"]


def _sliced(total: np.ndarray) -> pa.RecordBatch:
    parts = [x.tobytes() for x in total.reshape(SLICES, -1)]
    return pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], _SLICES)


def ngram_rarity(documents: DataFrame, shingle_words: int) -> np.ndarray:
    """A level from 0 to 63 for each counter: four for each doubling of how
    often its n-grams occur in all documents, above an average counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for batch in batches:
            for _, texts in groups_of_texts(batch.column("text"), GROUP_BYTES):
                runs = sequences(words_of(texts, CLASSES).hashes, shingle_words)
                total += np.bincount(_counter(runs), minlength=len(total))
        yield _sliced(total)

    total = combined_tables(documents.select("text").mapInArrow(count, "slice int, counts binary"), 1 << RARITY_BITS, np.add)
    above = np.log2(np.maximum(total, 1) / max(1.0, total.mean()))
    return np.clip(np.ceil(4 * above), 0, 63).astype(np.uint64)


def describe_sets(documents: DataFrame, shingle_words: int, percent: int, rarity: np.ndarray) -> DataFrame:
    """Per document: ``doc_id``, ``set_id`` (16 bytes that name its n-gram
    set), ``size``, ``prefix`` (the n-grams to join, rarest first) and ``bits``."""
    shared = documents.sparkSession.sparkContext.broadcast(rarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in groups_of_texts(batch.column("text"), GROUP_BYTES):
                other = set_sums(ngram_sets(texts, shingle_words, shared.value, OTHER_CLASSES))
                ngrams, first = sets = ngram_sets(texts, shingle_words, shared.value)
                names = np.stack([set_sums(sets), other], axis=1).tobytes()
                sizes = np.diff(first)
                owner = np.repeat(np.arange(len(texts)), sizes)
                flips = 64 * SIGNATURE_LONGS << np.ceil(np.log2(np.maximum(1, sizes / (64 * SIGNATURE_LONGS)))).astype(np.int64)
                ends = np.cumsum(flips)
                place = (ends - flips)[owner] + (ngrams % flips[owner].astype(np.uint64)).astype(np.int64)
                bits = np.packbits(np.bincount(place, minlength=ends[-1]) % 2 == 1).tobytes()
                length = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                within = np.arange(len(ngrams)) - first[owner]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)),
                        pa.array([names[a : a + 16] for a in range(0, len(names), 16)], pa.binary()),
                        pa.array(sizes),
                        _lists(ngrams[within < length[owner]].view(np.int64), length),
                        pa.array([bits[a:b] for a, b in zip(((ends - flips) // 8).tolist(), (ends // 8).tolist())], pa.binary()),
                    ],
                    ["doc_id", "set_id", "size", "prefix", "bits"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, set_id binary, size long, prefix array<long>, bits binary"
    )


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), pa.array(values))


def _least_overlap(percent: int) -> Column:
    return F.ceil(percent * (F.col("a.size") + F.col("b.size")) / (100 + percent))


def with_ngram_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """``entries`` (``ngram``, ``id`` and more) with the columns of their
    n-gram's only row in ``groups``; those without one go.

    The level in an n-gram bounds how many documents hold it, compared with an
    average counter.  Each doubling above ``WHOLE_LEVEL`` doubles the parts
    into which its entries are dealt, and its row is copied to each part.  The
    number of the ``part`` stays, so that another such join needs no shuffle.
    """
    parts = F.ceil(F.pow(F.lit(2.0), F.greatest(F.shiftrightunsigned("ngram", 58) - WHOLE_LEVEL, F.lit(0)) / 4))
    dealt = entries if "part" in entries.columns else entries.withColumn("part", F.pmod(F.xxhash64("id"), parts))
    copied = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.join(copied, ["ngram", "part"])


def _may_link(percent: int) -> Column:
    """Length and positional filter for rows ``a`` and ``b`` of one n-gram."""
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")) & (rest >= _least_overlap(percent))


def bits_that_differ(bits: pa.Array, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """In how many bits entries ``i`` and ``j`` of ``bits`` differ, pair by
    pair.  A longer row is folded to the length of the shorter, which gives
    the row that its set would have at that length."""
    lengths = pc.binary_length(bits).to_numpy() // 8
    rows, place = {}, np.zeros(len(bits), dtype=np.int64)
    for n in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == n)
        rows[n] = np.frombuffer(b"".join(bits.take(pa.array(own)).to_pylist()), dtype=np.uint64).reshape(-1, n)
        place[own] = np.arange(len(own))
    out = np.zeros(len(i), dtype=np.int64)
    for a in rows:
        for b in rows:
            both, n = np.flatnonzero((lengths[i] == a) & (lengths[j] == b)), min(a, b)
            step = max(1, (1 << 20) // max(a, b))
            for at in range(0, len(both), step):
                own = both[at : at + step]
                x = np.bitwise_xor.reduce(rows[a][place[i[own]]].reshape(-1, a // n, n), axis=1)
                y = np.bitwise_xor.reduce(rows[b][place[j[own]]].reshape(-1, b // n, n), axis=1)
                out[own] = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
    return out


def _suffix_may_link(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of structs with ``id``, ``size`` and ``bits`` whose
    sets don't differ too much, judging by their bits; as ids."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n = batch.column("total").to_numpy(), np.arange(batch.num_rows)
            bits = pa.concat_arrays([batch.column("a_bits"), batch.column("b_bits")])
            near = bits_that_differ(bits, n, n + len(n)) <= total - 2 * -(-percent * total // (100 + percent))
            yield batch.select(["a", "b"]).filter(pa.array(near))

    kind = pairs.select("a.id").schema["id"].dataType.simpleString()
    return pairs.select(
        F.col("a.id").alias("a"),
        F.col("b.id").alias("b"),
        (F.col("a.size") + F.col("b.size")).alias("total"),
        F.col("a.bits").alias("a_bits"),
        F.col("b.bits").alias("b_bits"),
    ).mapInArrow(judge, f"a {kind}, b {kind}")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b``) whose sets are similar."""
    with_sets = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"
    )
    both = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    total = F.size("set_a").cast("long") + F.size("set_b")
    # The union is the total less the intersection.
    return with_sets.where((100 + percent) * both >= percent * total).select("a", "b")


def _full_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int, rarity: np.ndarray) -> DataFrame:
    """``id`` and the whole ``set`` of the documents whose ids are ``wanted``.

    A table of fixed size, marked with the hashes of the wanted ids, turns
    most other texts away before they are shuffled; the join decides.
    """
    length, context = 1 << 24, documents.sparkSession.sparkContext
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(length)).alias("slot")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, dtype=bool)
        for batch in batches:
            total[batch.column("slot").to_numpy()] = True
        yield _sliced(np.packbits(total).view(np.int64))

    marks = wanted.select(slot).coalesce(SLICES).mapInArrow(mark, "slice int, counts binary")
    shared = context.broadcast((combined_tables(marks, length // 64, np.bitwise_or).view(np.uint8), rarity))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            marked = shared.value[0][slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(marked == 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in groups_of_texts(batch.column("text"), GROUP_BYTES):
                ngrams, first = ngram_sets(texts, shingle_words, shared.value[1])
                own = _lists(ngrams.view(np.int64), np.diff(first))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), own], ["id", "set"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    picked = documents.select("doc_id", "text", slot).mapInArrow(pick, f"doc_id {kind}, text string")
    # A shuffle keeps the two functions apart: in one task, each core would feed two workers.
    return picked.join(wanted.hint("shuffle_hash"), "doc_id", "left_semi").mapInArrow(read, f"id {kind}, set array<long>")


def _listed_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of ids that share an n-gram and pass the
    length and positional filter.  ``entries`` has ``ngram``, ``id``, ``size``
    and ``place``, and few rows for each n-gram."""
    own = entries.select("ngram", F.struct("id", "size", "place").alias("a"))
    pairs = own.join(own.withColumnRenamed("a", "b"), "ngram").where((F.col("a.id") < F.col("b.id")) & _may_link(percent))
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _pairs_apart(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that share an n-gram, lie in different
    components and pass all filters.

    ``entries`` has ``ngram``, ``n`` (entries of that n-gram), ``id``,
    ``size``, ``place``, ``component`` and ``bits``, the ``main`` component of
    that n-gram's leader, and ``strangers``, how many lie outside it.  A large
    group is split into blocks, and two blocks meet in a place of their own
    unless both are of the main component.  So a large group of near copies
    costs no more than its strangers do.
    """
    known = F.ceil((F.col("n") - F.col("strangers")) / BLOCK_SETS)
    strange = F.ceil(F.col("strangers") / BLOCK_SETS)
    is_known = F.col("component") == F.col("main")
    block = F.when(is_known, F.pmod(F.xxhash64("id"), known)).otherwise(known + F.pmod(F.xxhash64("id"), strange))
    dealt = (
        entries.withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.when(is_known, known).otherwise(0), known + strange - 1)))
        .withColumn("x", F.least("own", "other"))
        .withColumn("y", F.greatest("own", "other"))
        .repartition("ngram", "x", "y")
        .sortWithinPartitions("ngram", "x", "y")
        .select("ngram", "x", "y", "own", "id", "size", "place", "component", "bits")
    )

    def pairs_of(own, x, y, size, place, component, bits) -> tuple[np.ndarray, np.ndarray]:
        rest, a, b = size - place, np.flatnonzero(own == x), np.flatnonzero(own == y)
        found = [(a[:0], a[:0])]
        for at in range(0, len(a), 64):
            i, j = a[at : at + 64, None], b[None, :]
            total = size[i] + size[j]
            overlap = -(-percent * total // (100 + percent))
            may = (component[i] != component[j]) & (np.minimum(rest[i], rest[j]) >= overlap)
            may &= 100 * np.minimum(size[i], size[j]) >= percent * (total - np.minimum(size[i], size[j]))
            if x[0] == y[0]:
                may &= i < j
            k, m = np.nonzero(may)
            if len(k):
                near = bits_that_differ(bits, a[at + k], b[m]) <= (total - 2 * overlap)[k, m]
                found.append((a[at + k[near]], b[m[near]]))
        return tuple(np.concatenate(k) for k in zip(*found))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            rows = [x for x in (held, batch) if x is not None and x.num_rows]
            if not rows:
                continue
            rows = pa.concat_batches(rows)
            columns = [rows.column(c).to_numpy() for c in ("own", "x", "y", "size", "place", "component")]
            keys = np.stack([rows.column("ngram").to_numpy(), *columns[1:3]])
            starts = np.flatnonzero(np.any(np.diff(keys, axis=1), axis=0)) + 1
            ends = [*starts.tolist(), *([rows.num_rows] if batch is None else [])]
            found = [(keys[0, :0].astype(np.int64),) * 2]
            for start, end in zip([0, *ends], ends):
                if end - start > 1:
                    i, j = pairs_of(*(c[start:end] for c in columns), rows.column("bits").slice(start, end - start))
                    found.append((start + i, start + j))
            ids = rows.column("id")
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(k))) for k in zip(*found)], ["a", "b"])
            held = rows.slice(ends[-1] if ends else 0)

    kind = entries.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(pair, f"a {kind}, b {kind}")


def similar_components(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_shingles`` (distinct n-grams)
    and ``component_id``, the smallest id reachable over links.

    A text with fewer words than an n-gram has one n-gram, all its words;
    one without words, or NULL, has none and links with nothing.  Ids are
    whole numbers and must be unique; rows without an id keep a NULL component.
    """
    rarity = ngram_rarity(documents, shingle_words)
    described = stored(describe_sets(documents, shingle_words, percent, rarity), "sets")
    usable = described.where("size > 0 and doc_id is not null")
    kept = usable.groupBy("set_id").agg(F.min("doc_id").alias("id"))
    distinct = usable.join(kept.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "id")

    entries = distinct.select("id", "size", F.posexplode("prefix").alias("place", "ngram"))
    # Place and size in one number, so that a group's leader is found without sorting.
    order = F.col("place").cast("long") * (1 << 31) + F.col("size")
    groups = entries.groupBy("ngram").agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("leader_order"), F.min_by("id", order).alias("leader")
    )
    shared = stored(with_ngram_groups(entries, groups.where("n > 1")), "shared-ngrams")
    bits = described.select(F.col("doc_id").alias("id"), "size", "bits")

    leader = F.struct(
        F.shiftright("leader_order", 31).alias("place"), F.col("leader_order").bitwiseAND((1 << 31) - 1).alias("size")
    )
    with_leader = (
        shared.where("id != leader")
        .select(F.struct("place", "size").alias("a"), leader.alias("b"), F.col("id").alias("a_id"), F.col("leader").alias("b_id"))
        .where(_may_link(percent))
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
        .distinct()
    )

    def alike(pairs: DataFrame) -> DataFrame:
        a, b = (bits.select(F.col("id").alias(c), F.struct("id", "size", "bits").alias(f"{c}_set")) for c in ("a", "b"))
        both = pairs.join(a, "a").join(b, "b").select(F.col("a_set").alias("a"), F.col("b_set").alias("b"))
        return _suffix_may_link(both, percent)

    led = stored(alike(with_leader), "pairs")

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def verified(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = stored(_full_sets(documents, wanted, shingle_words, rarity), "full-sets")
        return stored(_verified(pairs, sets, percent), "links")

    # One leader for each set is enough to begin with.
    first = ordered(led.groupBy("a").agg(F.min("b").alias("b")))
    links = verified(first)
    known = connected_components(links).withColumnRenamed("node", "id")

    ends = [known.select(F.col("id").alias(c), F.col("component").alias(f"{c}_in")) for c in ("a", "b")]

    def apart_yet(pairs: DataFrame) -> DataFrame:
        placed = pairs.join(ends[0], "a", "left").join(ends[1], "b", "left")
        return placed.where(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b")

    # In a group of two, the leader was the only partner.
    listed = alike(apart_yet(_listed_pairs(shared.where(F.col("n").between(3, LISTED_SETS)), percent)))
    grouped = shared.where(F.col("n") > max(2, LISTED_SETS)).join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = F.max(F.when(F.col("id") == F.col("leader"), F.col("component"))).alias("main")
    apart = grouped.groupBy("ngram").agg(F.min("component").alias("x"), F.max("component").alias("y"), main).where("x != y")
    grouped = with_ngram_groups(grouped.drop("leader", "leader_order"), apart.select("ngram", "main"))
    strangers = grouped.where("component != main").groupBy("ngram").agg(F.count(F.lit(1)).alias("strangers"))
    open_entries = with_ngram_groups(grouped, strangers).join(bits.drop("size"), "id")
    rest = ordered(_pairs_apart(open_entries, percent).unionByName(listed).unionByName(apart_yet(led)))
    rest = stored(rest.join(first, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        known = connected_components(links.unionByName(verified(rest))).withColumnRenamed("node", "id")

    by_set = kept.join(known, "id", "left").select("set_id", F.coalesce("component", "id").alias("found"))
    return (
        described.select("doc_id", F.when(F.col("size") > 0, F.col("set_id")).alias("set_id"), F.col("size").alias("n_shingles"))
        .join(by_set, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
    )


def drop_near_copies(documents: DataFrame, **options) -> DataFrame:
    """One document of each component, the one with the smallest id, with all
    its columns.  Rows without an id stay."""
    copies = similar_components(documents, **options).where("doc_id != component_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def documents_similar_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nearly all their three-word runs."""
    return similar_components(table(spark, folder, "documents"), shingle_words=3, percent=90)
