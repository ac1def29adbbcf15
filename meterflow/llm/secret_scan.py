"""Finding secrets in text.

Three kinds are known by their form: values assigned to a name like
``password`` or ``api_key``, access keys that start with AKIA, and long
hexadecimal strings.  Others are found by novelty: near a sensitive word, a
string is reported when the text around it and a dictionary of common
identifiers don't help to compress it.  Its novelty is what it adds to the
compressed size of the text before it, per character; words and identifiers
add little, random keys nearly their full length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.tables import table

#: The kinds known by form, in the order in which equal starts are listed.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS_KEY = 6, 20
KINDS = ("assign", "access", "hex", "novel")

#: Words that make their surroundings sensitive.
SENSITIVE = re.compile(r"passw|secret|token|api_?key|credential|bearer|private_?key|auth", re.IGNORECASE | re.ASCII)
LEAST_CANDIDATE = 16
CANDIDATE_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_CANDIDATE},}}")
#: Characters around a candidate or a sensitive word that count as its context.
CONTEXT = 200
#: Compressed bytes per character from which a string counts as random.
LEAST_NOVELTY = 0.55
#: Common identifiers and words of configuration and code.
IDENTIFIERS = (
    "access_token refresh_token client_id client_secret api_key private_key public_key password username user_name "
    "authorization authentication credentials certificate configuration environment application connection database "
    "localhost example request response session cookie header content_type application/json Bearer Basic https:// "
    "http:// function return import export default public static private protected final class interface string "
    "integer boolean undefined null true false self this get set update delete insert select create server client "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 "
)


class Novelty:
    """Measures how many compressed bytes a string adds to its context."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        around = (text[max(0, start - CONTEXT) : start] + text[end : end + CONTEXT]).encode()
        own = text[start:end].encode()
        return (len(self.packer.compress(around + own)) - len(self.packer.compress(around))) / len(own)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (place in ``KINDS``) and end of each secret known by form."""
    found = []
    if SENSITIVE.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS_KEY]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    return sorted(found)


def novel_secrets(text: str, known: list[tuple[int, int, int]], novelty: Novelty) -> list[tuple[int, int, int]]:
    """Further random-looking strings near sensitive words, each in full: those
    that end in the context before a word or start in the context after it."""
    found, last = [], 0

    def free(start: int, end: int) -> bool:
        return all(end <= a or b <= start for a, _, b in known)

    def is_random(start: int, end: int) -> bool:
        own = text[start:end]
        mixed = any(c.isdigit() for c in own) and any(c.isalpha() for c in own)
        return mixed and free(start, end) and novelty(text, start, end) >= LEAST_NOVELTY

    for cue in SENSITIVE.finditer(text):
        first = max(last, cue.start() - CONTEXT)
        while first > last and text[first - 1] in CANDIDATE_CHARS:
            first -= 1
        for m in CANDIDATE.finditer(text, first, cue.start()):
            last = m.end()
            if is_random(m.start(), last):
                # The word may be letters within the string itself.
                whole = CANDIDATE.match(text, m.start()).end()
                last = whole if free(m.start(), whole) else last
                found.append((m.start(), 3, last))
        for m in CANDIDATE.finditer(text, max(last, cue.end()), cue.end() + CONTEXT + LEAST_CANDIDATE - 1):
            last = CANDIDATE.match(text, m.start()).end()
            if is_random(m.start(), last):
                found.append((m.start(), 3, last))
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id`` and ``secrets``, an array of
    structs with ``kind``, ``start`` and ``end`` (characters, end exclusive) in
    order of start.  Spans known by form may overlap across kinds; strings
    found by novelty overlap none.  NULL and empty texts have no secrets."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = known_secrets(text)
                spans = sorted(known + novel_secrets(text, known, novelty))
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, _SPANS)], ["doc_id", "secrets"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long>>"
    )


def documents_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by form, a digest of the spans known
    by form, and all spans as text."""
    return find_secrets(table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(f"cast(size(filter(secrets, x -> x.kind = '{k}')) as long) as n_{k}" for k in KINDS[:3]),
        "sha2(array_join(transform(filter(secrets, x -> x.kind != 'novel'), x -> concat_ws(':', x.kind, x.start, x.end)), ','), 256)"
        " as base_sha256",
        "array_join(transform(secrets, x -> concat_ws(':', x.kind, x.start, x.end)), ',') as spans",
        "cast(size(filter(secrets, x -> x.kind = 'novel')) as long) as n_novel",
    )
