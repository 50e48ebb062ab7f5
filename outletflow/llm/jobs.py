"""The operators over a folder of Parquet tables, one function each.

Every function reads ``<folder>/<table>.parquet`` whole and returns a row for
each of its rows. Texts and ids stay behind: results hold sizes, digests,
places and verdicts, small enough to keep and compare from run to run. The
operators themselves, which return texts and token ids, are in the modules
beside this one."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletflow.llm import (host_reputation, language_id, near_text, near_vectors, page_text, quality_rules, sequence_packing,
                            shard_table, site_lines, source_mix)
from outletflow.llm.staging import stage

#: Weights that the sources get in turn.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = tuple(f"shard-{k:03d}" for k in range(256))
URL_RULES = [
    host_reputation.UrlRule("allow", "org"),
    host_reputation.UrlRule("block", "example.org", "/es/"),
    host_reputation.UrlRule("block", "example.org", "/en/1"),
    host_reputation.UrlRule("allow", "com", "/fr/"),
    host_reputation.UrlRule("block", "com", "/de/"),
]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document: its size, its source's
    size and target, and ``taken``, with repeats."""
    docs = _read(spark, folder, "documents").select(
        "doc_id", "source", source_mix.count_words(F.col("text")).alias("size"))
    docs = stage(docs, "mix-sizes")
    mix = source_mix.plan_mix(docs, SOURCE_WEIGHTS)
    return mix.take(docs, "copies", details=True).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding, and whether it is the one to keep.
    ``audited_recall`` is the share of all links of a random sample of vectors
    that this run found."""
    vectors = _read(spark, folder, "embeddings")
    groups = stage(near_vectors.near_vector_groups(vectors), "vector-groups")
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"),
                         F.lit(near_vectors.audit_recall(vectors, groups)).alias("audited_recall"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with
    the CRC-32 of its token ids."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    pieces = sequence_packing.token_pieces(docs, vocabulary_file("word_bpe_49k.json", tokenizers))
    pieces = stage(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pack-pieces")
    return sequence_packing.pack_pieces(pieces, [F.col(c) for c in pieces.columns])


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the boilerplate lines of its source, and how many
    lines were dropped."""
    return site_lines.drop_boilerplate(_read(spark, folder, "documents"), dropped="n_dropped_lines").select(
        "doc_id", "source", "text", "n_dropped_lines")


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document, and whether it is kept: it passes the base,
    and by the rules' votes it is more likely good than not."""
    m = "measures"
    docs = stage(_read(spark, folder, "documents").select("doc_id", quality_rules.text_measures(F.col("text")).alias(m)),
                 "quality-measures")
    probability = quality_rules.good_probability(quality_rules.learn_rules(docs, m), m)
    failed = quality_rules.base_failed(m)
    return docs.select(
        "doc_id", *[f"{m}.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & (probability >= 0.5)).alias("kept"), probability.alias("probability"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of each page's url.

    A page shows the document whose number ends its path. Where that document
    is labelled, the page counts for its host: good if of good quality and not
    toxic."""
    pages = _read(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract(host_reputation.url_path(F.col("url")), r"/([0-9]{1,18})(?:\.html?)?/?$", 1)
    shown = pages.select(host_reputation.url_host(F.col("url")).alias("host"), number.try_cast("long").alias("doc_id"))
    labels = _read(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return host_reputation.judge_urls(pages, shown.join(labels, "doc_id"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length in code points."""
    return page_text.extract_text(_read(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, by its id."""
    return shard_table.place_on_shards(_read(spark, folder, "documents").select("doc_id", "n_chars"), "doc_id", list(SHARDS))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles and near-duplicate group of each document, and whether it is
    the one to keep."""
    groups = near_text.near_duplicate_groups(_read(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text, learned from the labelled documents that aren't
    held out: one in five is, by its id. Python workers get 1,000 texts at a time, as
    Spark's default of 10,000 makes long texts a large part of a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    docs = _read(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    models = language_id.learn_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_id.identify(F.col("text"), models).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.alike")
