"""Runs: stretches of a text that repeat the same few words again and again.

A run has a smallest period ``q`` (words ``q`` apart are equal), is at least
``2 * q`` words long, and no neighbouring word extends it.

*Grid.*  A run with period ``q`` covers two neighbouring points of the grid
``0, q, 2q, ...``, so only those are looked at: about ``n * log(n)`` pairs for
``n`` words.  How far the words behind and in front of two points agree tells
where the run starts and ends.

*Common extensions.*  Which words follow two places alike is answered without
reading them: suffixes are sorted, but only those that start at places of a
difference cover.  From any two places, a few words lead to two such places at
once; from there, the least common prefix between neighbours in the sorted order
answers, through a sparse table of minima.

Texts are worked on in groups, so that numpy handles many short ones at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
#: Texts are taken together up to this many words; a longer text comes alone.
GROUP_WORDS = 1 << 17

#: A difference cover: any two numbers can be moved by the same step, less than
#: ``CYCLE``, so that both are in ``COVER`` modulo ``CYCLE``.
CYCLE, COVER = 13, (0, 1, 3, 9)


def _steps() -> np.ndarray:
    inside = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    return np.array([[np.flatnonzero(inside[a : a + CYCLE] & inside[b : b + CYCLE])[0] for b in range(CYCLE)] for a in range(CYCLE)])


STEPS = _steps()


class CommonExtensions:
    """How many words from places ``i`` and ``j`` of one text on are equal.

    ``words`` are the numbered words of some texts; ``text`` says which text
    each is in.  Each text ends with a word that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.size = len(words)
        self.words = np.concatenate([words, np.full(CYCLE, -1, words.dtype)])
        self.text = text

    @cached_property
    def sampled(self) -> np.ndarray:
        return np.flatnonzero(np.isin(np.arange(self.size) % CYCLE, COVER))

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rank of each sampled suffix, and minima of the common prefixes of
        neighbours in that order, over stretches of 1, 2, 4, ... of them."""
        places = self.sampled
        number = np.full(self.size + 1, len(places), dtype=np.int64)
        number[places] = np.arange(len(places))
        keys = [self.text[places], *(self.words[places + k] for k in range(CYCLE))]
        levels, reach = [], CYCLE
        while True:
            order = np.lexsort(keys[::-1])
            new = np.zeros(len(order), dtype=bool)
            for key in keys:
                new[1:] |= key[order[1:]] != key[order[:-1]]
            rank = np.empty(len(order) + 1, dtype=np.int64)
            rank[order], rank[-1] = np.cumsum(new), -1
            levels.append(rank)
            if rank[order[-1]] == len(order) - 1:
                break
            # Suffixes equal so far go on with what follows, ranked already.
            keys = [rank[:-1], rank[number[np.minimum(places + reach, self.size)]]]
            reach *= 2
        a, b = places[order[:-1]], places[order[1:]]
        prefix = np.zeros(len(a), dtype=np.int64)
        for rank in reversed(levels):
            same = rank[number[a + prefix]] == rank[number[b + prefix]]
            prefix[same] += reach
            reach //= 2
        active = np.flatnonzero(self.text[a] == self.text[b])
        while len(active):
            at = prefix[active]
            active = active[self.words[a[active] + at] == self.words[b[active] + at]]
            prefix[active] += 1
        minima, width = [prefix], 1
        while 2 * width <= len(prefix):
            minima.append(np.minimum(minima[-1][:-width], minima[-1][width:]))
            width *= 2
        return levels[-1][number], minima

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        step = STEPS[i % CYCLE, j % CYCLE]
        length = np.zeros(len(i), dtype=np.int64)
        active = np.arange(len(i))
        for k in range(CYCLE):
            active = active[step[active] > k]
            active = active[self.words[i[active] + k] == self.words[j[active] + k]]
            length[active] += 1
        there = np.flatnonzero(length == step)
        if len(there):
            rank, minima = self._sorted
            x, y = rank[i[there] + step[there]], rank[j[there] + step[there]]
            low, count = np.minimum(x, y), np.abs(x - y)
            level = np.frexp(count.astype(np.float64))[1] - 1
            for n in np.unique(level).tolist():
                own = level == n
                start = low[own]
                least = np.minimum(minima[n][start], minima[n][start + count[own] - (1 << n)])
                length[there[own]] += least
        return length


def _grid_pairs(words: np.ndarray, text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal words at neighbouring grid points of one text: the first place and
    the period, for all periods that fit twice into the longest text."""
    size, most = len(words), longest // 2
    few = min(most, int(size**0.5))
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q in range(1, few + 1):
        found = np.flatnonzero(words[:-q:q] == words[q::q]) * q
        places.append(found)
        periods.append(np.full(len(found), q))
    # Large periods have few grid points, so take all periods for each point.
    for k in range(size // (few + 1) if most > few else 0):
        q = np.arange(few + 1, min(most, (size - 1) // (k + 1)) + 1)
        q = q[words[k * q] == words[(k + 1) * q]]
        places.append(k * q)
        periods.append(q)
    i, q = np.concatenate(places), np.concatenate(periods)
    own = text[i] == text[i + q]
    return i[own], q[own]


def _agree_nearby(words: np.ndarray, i: np.ndarray, q: np.ndarray, least: int) -> np.ndarray:
    """Whether places ``i`` and ``i + q`` lie in a stretch of at least ``least``
    places whose words equal those ``q`` further on."""
    length, size = np.zeros(len(i), dtype=np.int64), len(words)
    for sign in (1, -1):
        active = np.arange(len(i))
        for k in range(0 if sign > 0 else 1, least + 1):
            at = i[active] + sign * k
            inside = (at >= 0) & (at + q[active] < size)
            active, at = active[inside], at[inside]
            active = active[words[at] == words[at + q[active]]]
            length[active] += 1
    return length >= least


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of at least ``min_words`` words as rows ``text``, ``start``,
    ``length``, ``period``, in that order.

    ``words`` are the numbered words of some texts, each text ending with a word
    of its own; ``first`` says where each text starts, and the end of the last.
    """
    none = np.zeros((0, 4), dtype=np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if not len(words):
        return none
    i, q = _grid_pairs(words, text, int(np.diff(first).max()) - 1)
    least = np.maximum(min_words - q, q)
    # A few words tell most chance matches apart from runs.
    near = _agree_nearby(words, i, q, max(1, min(int(least.min(initial=1 << 30)), CYCLE)))
    i, q, least = i[near], q[near], least[near]
    if not len(i):
        return none

    # Sort suffixes only in texts that have candidates left.
    wanted = np.zeros(len(first) - 1, dtype=bool)
    wanted[text[i]] = True
    chosen = wanted[text]
    moved = np.cumsum(chosen) - 1
    place = np.flatnonzero(chosen)
    extension = CommonExtensions(words[chosen], text[chosen])
    begin = moved[first[:-1][text[i]]]
    i = moved[i]

    ahead = extension(i, i + q)
    back = np.maximum(least - ahead, 0)
    fits = np.flatnonzero(i - back >= begin)
    fits = fits[extension(i[fits] - back[fits], i[fits] + q[fits] - back[fits]) >= back[fits]]
    end = i + q + ahead
    # Many grid points lie in one run; period and end name it.
    _, one = np.unique(np.stack([q[fits], end[fits]]), axis=1, return_index=True)
    i, q, end, begin, low = (x[fits[one]] for x in (i, q, end, begin, back))
    high = i - begin
    while np.any(low < high):
        middle = (low + high + 1) // 2
        holds = extension(i - middle, i + q - middle) >= middle
        low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
    start = i - low
    # A multiple of the period has the same run; keep the smallest.
    order = np.lexsort([q, end, start])
    start, end, q = start[order], end[order], q[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, q = start[new], end[new], q[new]
    inside = place[start]
    rows = np.stack([text[inside], inside - first[text[inside]], end - start, q], axis=1)
    return rows[np.lexsort([q, rows[:, 1], rows[:, 0]])]


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, up to about ``GROUP_WORDS`` at a time."""
    group, held = [], 0
    for text in texts.cast(pa.large_binary()):
        words = (text.as_py() or b"").split()
        if group and held + len(words) > GROUP_WORDS:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words)
    if group:
        yield group


def _numbered(group: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Equal words get equal numbers; a number of its own ends each text."""
    first = np.concatenate(([0], np.cumsum([len(words) + 1 for words in group])))
    numbers: dict[bytes, int] = {}
    out = np.empty(int(first[-1]), dtype=np.int64)
    for k, (at, words) in enumerate(zip(first.tolist(), group)):
        out[at : at + len(words)] = [numbers.setdefault(word, len(numbers)) for word in words]
        out[at + len(words)] = -2 - k
    return out, first


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that a run repeats after its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    return b" ".join(words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist())


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start and period) and ``collapsed``, the text with
    each run cut to its first period and words joined by one space.

    Words are whatever ASCII white space separates.  A NULL or empty text has no
    runs and an empty collapsed text.  Rows are independent of each other.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _groups(batch.column("text")):
                found = find_runs(*_numbered(group), min_words)
                bounds = np.searchsorted(found[:, 0], np.arange(len(group) + 1))
                texts = [_collapsed(w, found[a:b]) for w, a, b in zip(group, bounds[:-1], bounds[1:])]
                fields = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(group)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )
                at += len(group)

    kind = documents.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return documents.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, runs {runs}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """``periodic_runs`` in figures: how many runs, the longest one (the first
    and then the shortest period of equals), and digests of all runs and of the
    collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    longest = F.col("longest")
    return found.withColumn("longest", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest.start).alias("start"),
        longest.length.alias("length"),
        (-longest.period).alias("period"),
        F.floor(1000 * longest.length / -longest.period).alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
