"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, documents, folder)``, works on all documents that
the one before has kept, and returns those that stay with all their columns.
The last returns the mix, in which a document appears as often as it is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.decontamination import drop_contaminated
from meterflow.llm.exact_dedup import drop_exact_copies
from meterflow.llm.language_id import drop_unidentified, fit_languages
from meterflow.llm.near_dedup import drop_near_copies
from meterflow.llm.source_mixing import mixed_documents
from meterflow.llm.tables import stored, table


def known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return drop_unidentified(documents, fit_languages(documents))


def without_exact_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return drop_exact_copies(documents)


def without_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return drop_near_copies(documents)


def without_benchmarks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(documents, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(documents)


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the documents in ``folder``.  Each stage's result is written
    and read again, so a lost executor never costs more than one stage."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
