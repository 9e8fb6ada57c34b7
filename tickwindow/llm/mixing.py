"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwindow.work import materialize, run_dir

GROUP_ROWS = 5000
#: Parts into which the documents of a source are dealt by hash to find the share that is repeated once more.
LUCK_PARTS = 4096


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``, where size is the number of words; null counts as 0."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", words.cast("long").alias("size"))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``.

    The targets share ``share`` of all sizes by weight. A source stops at ``max_epochs`` times its size;
    its excess goes to the others by weight, again and again, until no source is above its limit. Only
    sums of the open sources reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # tokens per unit of weight; it only rises, so a source once at its limit stays there
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        weight, used = sources.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, limit))).first()
        raised = (share * total - (used or 0)) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = raised


def taken_words(sized: DataFrame, seed: int) -> DataFrame:
    """Add ``taken``: the words the mix takes from each document, always whole repetitions.

    ``target / source_size`` repetitions are due. Documents are dealt by a seeded hash into small groups
    of one source. In each group, going from large to small in seeded order, a document gets the number
    of whole copies that brings the words taken closest to the words due, so a group ends within half of
    its smallest documents of its share.
    """
    def take(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "luck", "doc_id"], ascending=[False, True, True])
        copies, owed = [], 0.0
        for size, epochs in zip(group["size"], group["epochs"]):
            owed += size * epochs
            whole = min(max(int(owed / size + 0.5), int(epochs)), int(-(-epochs // 1))) if size else 0
            copies.append(whole)
            owed -= whole * size
        return group.assign(copies=copies)[["doc_id", "source", "size", "source_size", "target", "copies"]]

    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    luck = F.xxhash64("doc_id", F.lit(seed))
    groups = F.ceil(F.col("source_rows") / GROUP_ROWS)
    return (sized.withColumns({"epochs": epochs, "luck": luck, "part": F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), groups)})
            .groupBy("source", "part")
            .applyInPandas(take, "doc_id long, source string, size long, source_size long, target double, copies long")
            .withColumn("taken", F.col("copies") * F.col("size")))


def mix_sources(sized: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """One row per row of ``sized`` (``doc_id, source, size``): sizes, ``target`` of its source, ``copies`` and ``taken``.

    ``weights`` has one row per ``source``, null included; sources without a weight, or with one that is
    not positive, get nothing. No document is taken more than ``max_epochs`` times, rounded up. Empty
    documents and sources take nothing. The same rows, weights and seed give the same mix. Repeated rows
    count each by themselves, an empty table gives an empty result, and other columns are ignored.
    """
    folder = run_dir(sized.sparkSession, "mixing")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    named = weights.select(F.col("source").alias("name"), F.greatest("weight", F.lit(0)).alias("weight"))
    totals = totals.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0, ["weight"])
    targets = materialize(fill_targets(materialize(totals, f"{folder}/sources"), share, max_epochs), f"{folder}/targets")
    facts = targets.select(F.col("source").alias("name"), "source_size", "source_rows", "target")
    return taken_words(sized.select("doc_id", "source", "size").join(facts, F.col("source").eqNullSafe(F.col("name"))).drop("name"), seed)


def luck_part(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(LUCK_PARTS))


def repetitions(docs: DataFrame, weights_of: Callable[[DataFrame], DataFrame], share: float = 1.0, max_epochs: float = 2.0,
                seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; texts stay where they are read.

    ``weights_of`` turns a table of all sources (``source``) into their weights (``source, weight``). Every document gets
    the whole repetitions that are due to its source, and those of the first hash parts one more, up to the part where
    the source comes closest to its target. Rows with the same id are repeated alike. A row without an id or a source
    counts like any other; an empty table gives an empty result. All columns are kept as they are.
    """
    folder = run_dir(docs.sparkSession, "repetitions")
    parts = materialize(measured(docs).groupBy("source", luck_part(seed).alias("part")).agg(F.sum("size").alias("size")), f"{folder}/parts")
    totals = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights_of(totals).select(F.col("source").alias("name"), F.greatest("weight", F.lit(0)).alias("weight"))
    totals = totals.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0, ["weight"])
    targets = materialize(fill_targets(materialize(totals, f"{folder}/sources"), share, max_epochs), f"{folder}/targets")
    targets = targets.where("target > 0").select(F.col("source").alias("name"), F.floor(F.col("target") / F.col("source_size")).alias("whole"),
                                                 (F.col("target") % F.col("source_size")).alias("due"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("part"))  # at most LUCK_PARTS rows of each source
    closest = (parts.withColumn("taken", so_far).join(targets, F.col("source").eqNullSafe(F.col("name")))
               .groupBy("name", "whole", "due").agg(F.min(F.struct(F.abs(F.col("taken") - F.col("due")).alias("off"), "part")).alias("best")))
    limits = closest.select("name", "whole", F.when(F.col("best.off") < F.col("due"), F.col("best.part")).otherwise(-1).alias("last"))
    limits = materialize(limits, f"{folder}/limits").select(F.struct("name", "whole", "last").alias("limit"))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), luck_part(seed).alias("part"))
    copies = F.col("limit.whole") + F.when(F.col("part") <= F.col("limit.last"), 1).otherwise(0)
    return (rows.join(limits, F.col("of").eqNullSafe(F.col("limit.name")))
            .select("row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("row.*"))
