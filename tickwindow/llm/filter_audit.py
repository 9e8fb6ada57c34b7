"""How five document filters act together: what each removes, repeats or loses at every place of every order.

The documents come as a stream. Filters A to D look at one text only; E fails a document whose text an earlier
id holds, which a later file can still change. The state of each text is therefore the smallest id seen so far.
When a smaller one arrives, the former one is taken out of the counters and added again as a copy. Counters are
kept per part of the corpus and combination of failed filters; the report over all orders comes from them alone.

One state entry holds the texts of one hash bucket, about ``TEXTS_PER_BUCKET``, as each entry costs a call to
Python. For a corpus whose texts outgrow the executors' heap at about 100 bytes each, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwindow.work import run_dir

FILTERS = "ABCDE"
COPY = "E"
NO_ID = 2**63 - 1
PLACE = ["part", "quality", "toxic", "fails"]
ROWS = "text_key binary, id long, part string, quality int, toxic int, fails string, n long"
STATE = "texts array<struct<text_key: binary, id: long, part: string, quality: int, toxic: int, fails: string>>"
CHANGES = "part string, quality int, toxic int, fails string, n long"
TEXTS_PER_BUCKET = 100


def failed_alone(text: Column) -> Column:
    """The letters of the filters that a text fails by itself.

    A: under 100 words. B: under 80 % of the words distinct. C: over 10 % of the characters are A-Z. D: holds any of #$%&*|.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    tests = {"A": n < 100, "B": 100 * distinct < 80 * n, "C": 100 * capitals > 10 * F.length(text), "D": text.rlike("[#$%&*|]")}
    return F.concat(*[F.when(fails, F.lit(letter)).otherwise(F.lit("")) for letter, fails in tests.items()])


def first_of_each_text(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one text in one block of input: the first one as it is, the others counted as copies.

    However often a text occurs, a task hands on only a few rows of it.
    """
    for frame in frames:
        frame = frame.sort_values(["text_key", "id", *PLACE])
        copies = frame.duplicated("text_key")
        yield frame[~copies]
        if copies.any():
            counted = frame[copies].groupby(["text_key", *PLACE], as_index=False)["n"].sum()
            yield counted.assign(id=NO_ID, fails=counted["fails"] + COPY)[frame.columns]


def settle(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The changes of the counters when new rows arrive; ``state`` has the first row so far of each text of a bucket."""
    first = {bytes(text_key): tuple(row) for text_key, *row in (state.get[0] if state.exists else [])}
    changes = Counter()
    for frame in frames:
        for text_key, *row, n in zip(*(frame[name].tolist() for name in ("text_key", "id", *PLACE, "n"))):
            if row[-1].endswith(COPY):
                changes[tuple(row[1:])] += n
                continue
            row, known = tuple(row), first.get(text_key)
            if known is None or row < known:
                first[text_key] = row
                changes[row[1:]] += 1
                if known is None:
                    continue
                changes[known[1:]] -= 1
                row = known
            changes[(*row[1:-1], row[-1] + COPY)] += 1
    state.update(([(text_key, *row) for text_key, row in first.items()],))
    yield pd.DataFrame([(*place, n) for place, n in changes.items()], columns=[*PLACE, "n"])


def count_failures(docs: DataFrame, labels: DataFrame, buckets: int, folder: str) -> DataFrame:
    """``part, fails, n, good, toxic``: documents by failed filters, after all files of the stream ``docs``.

    Changes are written per micro-batch, so that a repeated one replaces its own.
    """
    text = F.coalesce("text", F.lit(""))
    labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = (docs.select("doc_id", F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_key"), F.coalesce("lang", F.lit("")).alias("part"),
                        failed_alone(text).alias("fails"))
            .join(labels, "doc_id", "left")
            .select("text_key", F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), "part",
                    *[F.coalesce(name, F.lit(0)).cast("int").alias(name) for name in ("quality", "toxic")], "fails",
                    F.lit(1).cast("long").alias("n")))
    changes = (rows.mapInPandas(first_of_each_text, ROWS)
               .withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(buckets))).groupBy("bucket")
               .applyInPandasWithState(settle, CHANGES, STATE, "update", "NoTimeout"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(PLACE).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")

    query = (changes.writeStream.foreachBatch(write).outputMode("update").trigger(availableNow=True)
             .option("checkpointLocation", f"{folder}/checkpoint").start())
    query.awaitTermination()
    written = docs.sparkSession.read.schema(CHANGES).parquet(f"{folder}/changes")
    return (written.groupBy("part", "fails")
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("quality") == 1, F.col("n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic")).where("n > 0"))


def all_orders(counters: DataFrame) -> DataFrame:
    """The report of ``audit`` from documents counted by part and failed filters."""
    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)]))
    steps = (counters.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("here", F.expr("instr(fails, filter) > 0"))
             .withColumn("earlier", F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails")))

    def count(condition: str, what: str = "n") -> Column:
        return F.sum(F.when(F.expr(condition), F.col(what)).otherwise(0))

    report = steps.groupBy("part", "filter_order", "step", "filter").agg(
        count("not here and not earlier").alias("kept"), count("here and not earlier").alias("removed"),
        count("here and earlier").alias("redundant"), count("fails = filter").alias("unique_fails"),
        count("here and not earlier", "good").alias("good_lost"), count("here and not earlier", "toxic").alias("toxic_lost"))
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit(docs: DataFrame, labels: DataFrame, rows: int = 10**6) -> DataFrame:
    """One row per part, order of the filters and step: ``part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley``.

    ``docs`` is a stream of documents; a part is a language, the empty text for null. ``labels`` (``doc_id, quality,
    toxic``) is a table; ``rows`` says about how many documents there are, which only sets how the state is split. A null text counts as empty. Rows without an id come after all others; of rows that repeat
    both id and text one counts as the first and the others as copies. An empty stream gives an empty result; other
    columns are ignored.
    """
    return all_orders(count_failures(docs, labels, rows // TEXTS_PER_BUCKET + 1, run_dir(docs.sparkSession, "filter-audit")))
