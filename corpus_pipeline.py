"""Turn the ``documents`` table into a training mix, stage by stage.

Each stage takes the session, the documents left so far and the folder of input
tables.  ``run`` writes what a stage keeps and reads it again for the next one,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import decontamination, language, mixing, secrets, simhash
from clickpulse.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in some language: null texts and texts without a letter go.

    The classifier itself rejects none: whatever language and score it gives, and
    also if no document has a label to learn from, a text with a letter stays.
    """
    model = language.learn(docs)
    judged = language.identify(docs, model, keep=tuple(docs.columns), prefix="_")
    return judged.where(~F.col("_lang_pred").eqNullSafe(language.UNDETERMINED)).select(*_columns(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def live_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with live credentials masked; widely copied examples stay."""
    return secrets.mask_live_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: every document as often as its source's target asks for, numbered by ``copy``."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("secrets", live_secrets_masked),
    ("mix", mixed_sources),
]


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{name}`") for name in docs.columns]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
