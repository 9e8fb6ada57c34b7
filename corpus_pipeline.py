"""From raw documents to token files for training, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written as a table before
the next stage reads it as its ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwindow.llm import decontaminate, mixing, near_dedup, quality, token_records
from tickwindow.llm.queries import END_ID, rotating_weights, table
from tickwindow.work import materialize, run_dir

LEAST_QUALITY = 0.3
#: Bits of a hashed id that choose one of the 64-bit words of a bitmap.
WORD_BITS = 18


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``; rows without an id stay.

    A bitmap of hashed ids, ``2 ** WORD_BITS`` short rows at most, goes to every task. Rows that it does not mark stay where they
    are read; only the others are compared with the ids themselves.
    """
    place = F.xxhash64("doc_id")
    word, bit = F.shiftrightunsigned(place, 64 - WORD_BITS), F.expr("shiftleft(1L, cast(xxhash64(doc_id) & 63 as int))")
    marks = ids.where("doc_id is not null").groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    rows = (docs.select("doc_id", F.struct("*").alias("row"), word.alias("at"), bit.alias("bit"))
            .join(F.broadcast(marks), F.col("at") == F.col("word"), "left")
            .withColumn("marked", F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))))
    checked = rows.where("marked").join(ids.select("doc_id").distinct(), "doc_id", "left_anti")
    return rows.where("not marked").select("row.*").union(checked.select("row.*"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = quality.score(docs, quality.train(docs, labels))
    rejected = materialize(scores.where(F.col("score") < LEAST_QUALITY), f"{run_dir(spark, 'quality')}/rejected")
    return without(docs, rejected)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates, and one row of each id; rows without an id stay.

    Of rows that repeat an id, the first by all columns stays.
    """
    folder = run_dir(spark, "near-duplicates")
    groups = materialize(near_dedup.near_duplicates(docs).select("doc_id", "kept"), f"{folder}/groups")
    repeated = materialize(groups.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_and("kept").alias("kept"))
                           .where("n > 1 and kept"), f"{folder}/repeated")
    single = without(docs, groups.where("not kept").select("doc_id").union(repeated.select("doc_id")))
    if repeated.isEmpty():
        return single
    row = F.struct("*")
    first = docs.join(repeated.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.min(row).alias("row"))
    return single.union(first.select("row.*"))


def leave_out_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    leaks = decontaminate.leaked_items(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return without(docs, materialize(leaks, f"{run_dir(spark, 'benchmark')}/leaks"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights; copies are rows of their own."""
    return mixing.repetitions(docs, rotating_weights)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token records and return their index."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_records.write_token_records(docs, file.read(), END_ID, run_dir(spark, "training-tokens"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", leave_out_benchmark),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the index of the token files."""
    folder, docs = run_dir(spark, "corpus"), table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
