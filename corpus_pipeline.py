"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, folder) and
returns a DataFrame; ``run`` writes every result as Parquet to the shared
checkpoint folder and hands it to the next step. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletflow.llm import jobs, near_text, quality_rules, sequence_packing, site_lines, source_mix
from outletflow.llm.staging import stage

#: Texts that Python workers get at a time. Long texts make Spark's default of
#: 10,000 a large part of a worker's memory.
TEXTS_AT_A_TIME = "1000"


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_A_TIME)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules find bad."""
    _bound_batches(spark)
    return quality_rules.keep_good(docs)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source's boilerplate lines out of its texts."""
    _bound_batches(spark)
    columns = docs.columns
    cleaned = site_lines.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group."""
    _bound_batches(spark)
    return near_text.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes sources by weight; a document that is taken more than once comes
    as often as that."""
    return source_mix.mixed_documents(docs, jobs.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in pieces, each with its place in a training sequence."""
    _bound_batches(spark)
    pieces = stage(sequence_packing.token_pieces(
        docs.select("doc_id", "source", "text"), jobs.vocabulary_file("word_bpe_49k.json")), "pipeline-pieces")
    order = [F.col("doc_id"), F.col("piece"), F.col("length"), F.crc32("ids")]
    return sequence_packing.pack_pieces(pieces, order)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_site_boilerplate),
    ("near dedup", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
