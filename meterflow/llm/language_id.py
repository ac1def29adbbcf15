"""Language identification by nearest centroid.

A text becomes a vector of hashed byte n-grams (one to three bytes of its
lower-case letters and spaces), weighted by TF-IDF and scaled to length one.
Each language has a few centroids, found by spherical k-means over a sample
of its labelled texts, so that for instance shouted or tabular texts can have
a centre of their own.  A text gets the language of the most similar
centroid; it is rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import table
from meterflow.llm.words import groups_of_texts, text_bytes

#: The model is fitted on about this many texts of each language.
SAMPLE_PER_LANGUAGE = 600
CENTROIDS = 4
#: A centroid that stands for a smaller part of its language's sample is
#: dropped: such small groups are mostly mislabelled texts.
LEAST_SHARE = 0.08
BUCKETS = 4096
#: Texts less similar than this to every centroid are rejected.  A text with
#: few n-grams can't be very similar to any, so the limit falls with the root
#: of their number below ``FULL_NGRAMS``.
LEAST_SIMILARITY = 0.12
FULL_NGRAMS = 300
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]


#: ASCII letters keep their value; other ASCII bytes count as a space.
_LETTERS = np.array([b if b >= 0x80 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint32)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """One row of hashed n-gram counts per text; NULL has none."""
    raw, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    letters = _LETTERS[raw]
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    counts = np.zeros(len(texts) * BUCKETS, dtype=np.int64)
    gram = np.zeros(len(letters), dtype=np.uint32)
    for n in (1, 2, 3):
        end = len(letters) - n + 1
        if end <= 0:
            break
        gram = gram[:end] * np.uint32(256) + letters[n - 1 :]
        # Within one text, and not starting with a space twice over.
        own = owner[:end] == owner[n - 1 :]
        own &= (letters[:end] != 32) if n == 1 else (letters[:end] != 32) | (letters[1 : end + 1] != 32)
        bucket = ((gram[own] + np.uint32(n * 0x1000193)) * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts += np.bincount(owner[:end][own] * BUCKETS + bucket, minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _centroids(vectors: np.ndarray, k: int, least_share: float) -> np.ndarray:
    """Spherical k-means; starts from texts spread by farthest-first choice."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centres = vectors[chosen]
    for _ in range(15):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    share = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres)) / len(vectors)
    return centres[share >= min(least_share, share.max())]


def fit_languages(
    labelled: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids: int = CENTROIDS,
    least_share: float = LEAST_SHARE,
) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are not used.

    The sample is drawn by a hash of the text, so it is the same on each run,
    and holds whole texts.  Only the n-gram counts of sampled texts reach the
    driver.
    """
    known = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.ones(BUCKETS), np.zeros((0, BUCKETS)), [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in groups_of_texts(batch.column("text")):
                rows = [x.astype(np.uint32).tobytes() for x in ngram_counts(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(first, len(texts)), pa.array(rows, pa.binary())], ["lang", "counts"]
                )

    sample = known.where(draw < share[F.col("lang")]).mapInArrow(count, "lang string, counts binary").collect()
    if not sample:
        return LanguageModel(np.ones(BUCKETS), np.zeros((0, BUCKETS)), [])
    texts_with = np.zeros(BUCKETS, dtype=np.int64)
    for row in sample:
        texts_with += np.frombuffer(row.counts, dtype=np.uint32) > 0
    idf = np.log((1 + len(sample)) / (1 + texts_with)) + 0.1
    centres, names = [], []
    # A language at a time: vectors take several times the memory of counts.
    for lang in sorted({row.lang for row in sample}):
        counts = np.stack([np.frombuffer(row.counts, dtype=np.uint32) for row in sample if row.lang == lang])
        own = _centroids(unit_vectors(counts, idf), centroids, least_share)
        centres.append(own)
        names += [lang] * len(own)
    return LanguageModel(idf.astype(np.float32), np.concatenate(centres).astype(np.float32), names)


def identify_languages(documents: DataFrame, model: LanguageModel, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``lang_pred``, ``score`` (cosine
    similarity to the nearest centroid, 0 to 1) and ``rejected``.

    A NULL text or one without any letter gets ``und`` and score 0, as does
    every text when there was nothing to learn from; these are rejected too.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, centres, names = shared.value
        for batch in batches:
            for first, texts in groups_of_texts(batch.column("text")):
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                score, best, least = np.zeros(len(texts)), np.full(len(texts), len(names)), least_similarity
                if names:
                    counts = ngram_counts(texts)
                    least = least_similarity * np.sqrt(np.minimum(1, (counts > 0).sum(axis=1) / FULL_NGRAMS))
                    near = unit_vectors(counts, idf).astype(np.float32) @ centres.T
                    best = np.where(letters, near.argmax(axis=1), len(names))
                    score = np.where(letters, near.max(axis=1).clip(0, 1), 0.0)
                lang = [[*names, UNKNOWN][i] for i in best.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array(lang, pa.string()),
                        pa.array(score.astype(np.float64)),
                        pa.array((best == len(names)) | (score < least)),
                    ],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean"
    )


def drop_unidentified(documents: DataFrame, model: LanguageModel, **options) -> DataFrame:
    """The documents in a language the model knows, with all their columns.
    Rows without a ``doc_id`` stay: a verdict could not be traced to them."""
    rejected = identify_languages(documents, model, **options).where("rejected").select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)


def held_out() -> Column:
    """A fifth of all documents by id, kept out of training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the other four fifths."""
    documents = table(spark, folder, "documents")
    found = identify_languages(documents, fit_languages(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
