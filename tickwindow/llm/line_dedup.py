"""Remove boilerplate: lines that occur on many distinct sites and in as many different texts.

A text that was copied to many sites is no boilerplate and keeps its lines. The spread of every line is estimated by HyperLogLog sketches that merge during aggregation.
Lines whose estimate is too close to the threshold to be sure get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwindow.work import materialize, run_dir

SKETCH_BITS = 10
#: Relative distance from the threshold within which an estimate is not trusted: over six standard errors of the sketch.
DOUBT = 0.25


def spread_lines(lines: DataFrame, min_sites: int, folder: str) -> DataFrame:
    """The hashes of ``lines`` (``line, site, content``) on at least ``min_sites`` distinct sites and in as many contents."""
    sites, contents = (F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS))) for c in ("site", "content"))
    spread = materialize(
        lines.groupBy("line").agg(F.least(sites, contents).alias("spread"))
        .where(F.col("spread") >= min_sites * (1 - DOUBT)), f"{folder}/spread")
    sure = F.col("spread") > min_sites * (1 + DOUBT)
    counted = (lines.join(spread.where(~sure).select("line"), "line", "left_semi")
               .groupBy("line").agg(F.least(F.countDistinct("site"), F.countDistinct("content")).alias("spread"))
               .where(F.col("spread") >= min_sites))
    return materialize(spread.where(sure).select("line").union(counted.select("line")), f"{folder}/boilerplate")


def remove_boilerplate(docs: DataFrame, min_sites: int = 3) -> DataFrame:
    """All columns of ``docs`` with boilerplate lines taken out of ``text``, plus ``n_lines`` and ``n_removed``.

    Lines end at line feeds and are compared without white space at their ends. Blank lines always stay. A
    null source is no site. Texts that differ only in white space count as one. A null text stays null with 0 lines; a text whose lines all go becomes empty.
    Repeated rows and repeated ids are each handled by their own text. An empty table gives an empty result. Other
    columns stay as they are, but for ones named ``n_lines`` or ``n_removed``, which the counts replace.
    """
    folder = run_dir(docs.sparkSession, "line-dedup")
    key = F.xxhash64("text")  # equal texts lose equal lines, so they share one row of positions
    lines = materialize(
        docs.select(key.alias("text_key"), F.xxhash64(F.regexp_replace("text", r"\s+", "")).alias("content"),
                    F.col("source").alias("site"), "text")  # once per text, not once per line
        .select("text_key", "content", "site", F.posexplode(F.split("text", "\n")).alias("at", "raw"))
        .select("text_key", "content", "site", "at", F.regexp_replace("raw", r"^\s+|\s+$", "").alias("raw")).where("raw != ''")
        .select("text_key", "content", "site", "at", F.xxhash64("raw").alias("line")), f"{folder}/lines")
    boilerplate = spread_lines(lines.select("line", "site", "content"), min_sites, folder)
    removed = materialize(lines.join(boilerplate, "line", "left_semi").groupBy("text_key")
                          .agg(F.collect_set("at").alias("gone")), f"{folder}/removed")
    # One row per changed text: this side grows with the documents, so it is never broadcast.
    rows = (docs.select(F.struct("*").alias("row"), key.alias("text_key")).join(removed.hint("merge"), "text_key", "left")
            .withColumn("lines", F.split("row.text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(text)
    return rows.select(
        *[text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
