"""Ready-to-run jobs over the tables of a folder, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwindow.llm import (collocations, decontaminate, embedding_dedup, exact_dedup, filter_audit, language_id, line_dedup,
                            mixing, near_dedup, quality, token_records, toxicity, warc_zip)
from tickwindow.work import materialize, run_dir

END_ID = 2
#: Most bytes of files that the filter audit reads in one micro-batch.
AUDIT_BATCH = 64 << 30


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, that a document belongs to by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % parts


def text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all documents with the same text."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to packaged web archives and read back: payload size, digest and record type of each."""
    return warc_zip.archived_pages(table(spark, tables_dir, "pages")).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), F.col("target").alias("url"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from training."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality.score(docs, quality.train(docs, labels)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def text_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training.

    ``lang_pred`` is the closest learned language even where ``rejected`` says that the text fits none.
    """
    docs = table(spark, tables_dir, "documents")
    return language_id.identify(docs, language_id.train(docs.where(fold(4) != 2))).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, verbatim or with other numbers, names or units."""
    return decontaminate.leaked_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def corpus_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token records, read back from their files: place, length and checksum of each.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        index, records = token_records.token_records(table(spark, tables_dir, "documents"), file.read(), END_ID)
    read = records.select("file", "offset", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return token_records.with_starts(read, index).select("doc_id", "start", "n_tokens", "ids_crc32")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that several sources share."""
    return line_dedup.remove_boilerplate(table(spark, tables_dir, "documents"))


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from learning the lexicon."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score(docs, toxicity.learn(docs, labels)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def rotating_weights(sized: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 and so on for the sources in the order of their code points, null last."""
    order = Window.orderBy(F.asc_nulls_last("source"))  # one row per source
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.row_number().over(order) - 1) % 3 + 1)
    return sized.select("source").distinct().select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of half again as many words as all documents have, with at most two passes over any source."""
    sized = materialize(mixing.measured(table(spark, tables_dir, "documents")), f"{run_dir(spark, 'source-mix')}/sizes")
    return mixing.mix_sources(sized, rotating_weights(sized), share=1.5, max_epochs=2.0).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def text_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its group of near duplicates by pairs of words, at a similarity of 80 %."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), width=2, percent=80)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding the number of others at a cosine of 0.95 or more, and its group over such links."""
    return embedding_dedup.similar_vectors(table(spark, tables_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five common filters remove from the documents, alone and in every order."""
    # A stream takes a plain path for a folder; only a pattern may also match a single file.
    known = table(spark, tables_dir, "documents")
    docs = (spark.readStream.schema(known.schema).option("maxBytesPerTrigger", str(AUDIT_BATCH))
            .parquet(f"{tables_dir}/documents.parque[t]"))
    return filter_audit.audit(docs, table(spark, tables_dir, "labels"), known.count())
