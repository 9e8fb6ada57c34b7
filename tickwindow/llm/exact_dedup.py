"""Exact deduplication that keeps very frequent texts out of the shuffle.

Misra-Gries summaries of all partitions find the few digests that may be frequent. Their exact group
facts are broadcast, so their rows are settled where they are read. All other digests are rare enough
for an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwindow.work import materialize, run_dir

COUNTERS = 1000


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of the text with each run of white space as one space; null is empty."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))


def summarize(counts: pd.Series, counters: int) -> pd.Series:
    """Reduce exact or summed counts to at most ``counters`` entries, the Misra-Gries way.

    The largest count that does not fit is taken off every entry, so each count falls short by at
    most 1/(counters + 1) of all rows.
    """
    if len(counts) <= counters:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - counters - 1)[len(counts) - counters - 1]
    counts = counts - cut
    return counts[counts > 0]


def frequent_candidates(digests: DataFrame, rows: int, counters: int = COUNTERS) -> DataFrame:
    """Every digest that holds more than 2/(counters + 1) of ``rows``; at most ``counters`` + 1 digests in all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            new = batch.column(0).to_pandas().value_counts()
            summary = summarize(summary.add(new, fill_value=0).astype("int64"), counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(summary.index, pa.binary()), pa.array(summary.to_numpy(), pa.int64())], ["digest", "seen"])

    parts = digests.select("digest").mapInArrow(count, "digest binary, seen long")
    return (parts.groupBy("digest").agg(F.sum("seen").alias("seen"))
            .where(F.col("seen") > rows / (counters + 1)).select("digest"))


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents whose texts are equal up to white space form a group; the smallest ``doc_id`` stays. Null
    and blank-free empty texts are equal. A row with a null id joins its group but never stays unless
    the whole group has null ids; of rows that repeat the smallest id, all stay. An empty table gives an
    empty result. Other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "exact-dedup")
    digests = materialize(text_digests(docs), f"{folder}/digests")
    facts = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    candidates = frequent_candidates(digests, digests.count(), counters)
    winners = materialize(digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*facts),
                          f"{folder}/winners")  # at most counters + 1 rows
    settled = digests.join(F.broadcast(winners), "digest")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti")
    groups = rest.groupBy("digest").agg(*facts)
    return settled.unionByName(rest.join(groups, "digest")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
