"""Near-duplicate documents: one-permutation sketches, banded buckets and star-shaped candidate links.

Each document is hashed once; its shingle hashes fall into bins whose smallest values form the sketch,
and empty bins borrow from bins chosen by a fixed random order (optimal densification). Documents that
agree on all rows of a band share a bucket. A bucket links its members to a few centres only, so the
number of candidate pairs grows with the number of documents, not with the square of a group. Every
candidate is confirmed on the full shingle sets. The first pass tries one link per document, the second one a
few centres per bucket. The last pass looks for links that are left between the groups of a bucket: it compares
all members of small buckets, and joins the texts of large ones on their rarest shingles, of which two similar
texts always share one. Texts that share such a shingle with many others are dealt to blocks, and all of them are compared,
first by their signatures and then, where these are alike, on their full shingle sets. Texts that share many such
shingles are compared once for all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwindow.llm.words import FOLD_ASCII_CASE, hash_words, mix, shingles, small_parts, text_bytes
from tickwindow import work

#: Tasks per core that write an intermediate table.
WRITERS = 4
BINS = 128
BAND_ROWS = 4
#: Bits kept of each bin. At a similarity of 0.8 they differ in 24 of 128 bins on average, and in more than
#: ``MAX_DIFFERENT`` with a probability below 1e-6; at 0.5 they do so nearly always.
BIN_BITS = 4
MAX_DIFFERENT = 47
CENTRES = 2
#: Passes over centres before the search for all links that are left.
CENTRE_TURNS = 2
#: Most members of a bucket that are all compared with each other.
FEW = 8
#: About how many shingles a block of texts holds that is compared with another at once; each text counts as ``TEXT_COST`` more.
BLOCK_SHINGLES, TEXT_COST = 1 << 20, 500
#: To send and hash a text counts as much as to compare it with so many others; an estimate, which only decides how texts are dealt.
SENDING_COST = 200
#: One text in so many is counted to tell common shingles from rare ones, and about how many common ones are told
#: apart. Any order of the shingles finds all links; a better one compares fewer texts.
COUNTED, COMMON = 4, 1 << 20
EMPTY = np.uint64(2**64 - 1)
ORDERS = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
SKETCH = ("doc_id long, n_shingles long, digest binary, bits array<long>, bands array<long>")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table of a few files per core of the cluster and read it back.

    The tables between passes have short rows and shrink with every pass; a file for each shuffle
    partition would take longer to create than to fill.
    """
    return work.materialize(df.coalesce(WRITERS * df.sparkSession.sparkContext.defaultParallelism), path)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    values, firsts = shingles(*hash_words(*text_bytes(column), FOLD_ASCII_CASE), width)
    return [np.unique(values[i:j]) for i, j in zip(firsts[:-1], firsts[1:])]


def densified(bins: np.ndarray) -> np.ndarray:
    """Fill each empty bin with the first non-empty one in that bin's own random order."""
    for at in range(0, len(bins), 512):
        part = bins[at:at + 512]
        found = (part != EMPTY)[:, ORDERS].argmax(axis=2)
        part[:] = np.take_along_axis(part, ORDERS[np.arange(BINS), found], axis=1)
    return bins


def sketch(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and a short signature of each set."""
    bins = np.full((len(sets), BINS), EMPTY)
    if sets:
        values = np.concatenate(sets)
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        np.minimum.at(bins.reshape(-1), rows * BINS + (values >> np.uint64(57)).astype(np.int64), mix(values))
    bins = densified(bins)
    keys = np.zeros((len(sets), BINS // BAND_ROWS), np.uint64) + np.arange(BINS // BAND_ROWS, dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bins[:, row::BAND_ROWS])
    low = mix(bins + np.arange(BINS, dtype=np.uint64))
    bits = [np.packbits((low >> np.uint64(i) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64) for i in range(BIN_BITS)]
    return keys.view(np.int64), np.concatenate(bits, axis=1)


def different_bins(left: str, right: str) -> Column:
    """In how many bins the kept bits of two signatures differ."""
    words = BINS // 64
    differ = [[F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i))) for i in range(word, words * BIN_BITS, words)] for word in range(words)]
    return sum(F.bit_count(reduce(Column.bitwiseOR, columns)) for columns in differ)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """The size, digest, signature and band keys of each document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in small_parts(batch, 1)):
            sets = shingle_sets(batch.column(1), width)
            lists = [pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * values.shape[1], values.reshape(-1))
                     for values in sketch(sets)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                lists[1], lists[0]], ["doc_id", "n_shingles", "digest", "bits", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCH)


def confirmed(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity; texts come as ``text_a, text_b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in small_parts(batch, 2)):
            keep = []
            for left, right in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width)):
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def common_shingles(texts: DataFrame, width: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that at least ``least`` of the counted ``texts`` (``node, text``) hold, in order, and how many do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in small_parts(batch, 0)):
            values, n = np.unique(np.concatenate(shingle_sets(batch.column(0), width)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])

    counted = texts.where(F.pmod(F.xxhash64("node"), F.lit(COUNTED)) == 0).select("text")
    rows = (counted.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).toArrow())
    values, n = rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(values)
    return values[order], n[order]


def rarest_shingles(texts: DataFrame, width: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``node, root, size, shingle, first`` for the rarest shingles of each of ``texts`` (``node, root, text``).

    Of two texts that reach the similarity, the larger one shares one of its rows with a ``first`` row of the
    smaller one: leaving out all of them would leave less in common than the similarity needs.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = shared.value
        for batch in (part for batch in batches for part in small_parts(batch, 2)):
            sets = shingle_sets(batch.column(2), width)
            rare, first = [], []
            for values in sets:
                size, count_of = len(values), np.zeros(len(values), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                    count_of = np.where(known[at] == values, n[at], 0)
                rare.append(values[np.argsort(count_of, kind="stable")[:size - -(-percent * size // 100) + 1]])
                first.append(np.arange(len(rare[-1])) <= size - -(-2 * percent * size // (100 + percent)))
            rows = np.repeat(np.arange(len(sets)), [len(values) for values in rare])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                pa.array(np.array([len(values) for values in sets], np.int64)[rows]),
                pa.array(np.concatenate(rare).view(np.int64)), pa.array(np.concatenate(first))],
                ["node", "root", "size", "shingle", "first"])

    return texts.select("node", "root", "text").mapInArrow(run, "node long, root long, size long, shingle long, first boolean")


def similar_sizes(left: str, right: str | Column, percent: int) -> Column:
    return 100 * F.least(left, right) >= percent * F.greatest(left, right)


def pairs_between(members: DataFrame, key: str, percent: int, path: str) -> tuple[DataFrame, DataFrame]:
    """``a, b`` for members (``node, root, size, first``) of different groups that share a ``key`` with few others.

    Up to ``FEW`` members of a key are all paired, the smaller one of a pair being a ``first`` row; groups are paired
    before their members, so that members of one large group are never paired with each other. The members of
    other keys come as a second table, for ``links_in_crowds``.
    """
    keys = (members.groupBy(key).agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
                                     F.sum(F.col("size") + TEXT_COST).alias("cost"))
            .where("low < high").select(key, (F.col("n") <= FEW).alias("all"), "cost"))
    mixed = materialize(members.join(keys, key), path)
    few = mixed.where("all")
    groups = few.select(key, "root").distinct()
    firsts = few.where("first").select(key, F.col("root").alias("root_a"), F.col("node").alias("a"), F.col("size").alias("size_a"))
    between = (firsts.select(key, "root_a").distinct().join(groups.withColumnRenamed("root", "root_b"), key)
               .where("root_a != root_b"))
    others = few.select(key, F.col("root").alias("root_b"), F.col("node").alias("b"), F.col("size").alias("size_b"))
    pairs = (firsts.join(between, [key, "root_a"]).join(others, [key, "root_b"])
             .where((F.col("size_a") <= F.col("size_b")) & similar_sizes("size_a", "size_b", percent)))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs, mixed.where("not all").select(key, "node", "root", "cost")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of ``sets`` have in common."""
    values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    holders = np.diff(np.append(starts, len(values)))
    counts = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 2 ** 24
    often = np.repeat(holders > FEW, holders)
    rare, rare_rows = values[~often], rows[~often]
    for step in range(1, FEW):  # two holders of a value held by few are less than FEW places apart
        same = np.flatnonzero(rare[step:] == rare[:-step])
        np.add.at(counts, (rare_rows[same], rare_rows[same + step]), 1)
    columns = np.repeat(np.arange((holders > FEW).sum()), holders[holders > FEW])
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, 1024):
        i, j = np.searchsorted(columns, [at, at + 1024])
        held = np.zeros((len(sets), 1024), np.float32)
        held[rows[often][i:j], columns[i:j] - at] = 1
        counts += np.triu(held @ held.T, 1)
    return counts


def like_another(signatures: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Which texts may reach the similarity with one of another group, by their signatures."""
    words = signatures.view(np.uint64).reshape(len(roots), BIN_BITS, BINS // 64)
    found = np.zeros(len(roots), bool)
    for at in range(0, len(roots), 64):
        part = slice(at, at + 64)
        differ = reduce(np.bitwise_or, (words[part, None, i] ^ words[None, :, i] for i in range(BIN_BITS)))
        found[part] = ((np.bitwise_count(differ).sum(axis=2) <= MAX_DIFFERENT) & (roots[part, None] != roots)).any(axis=1)
    return found


def in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Deal the members of each key to blocks: ``block`` is a row's own, and it stands in each pair ``i, j`` of blocks to compare."""
    blocks = F.ceil(F.col("cost") / BLOCK_SHINGLES).cast("int")
    others = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    return (members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .select(key, "node", "root", "block", F.inline(others)))


def alike_in_crowds(members: DataFrame, signatures: DataFrame, key: str, path: str) -> DataFrame:
    """The ``members`` (``key, node, root, cost``) that are like one of another group by their signatures (``node, size, bits``).

    Signatures are short, so only the texts of these few have to be sent to where they are compared.
    """
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        found = like_another(group["bits"].combine_chunks().flatten().to_numpy(), group["root"].to_numpy())
        return group.select([key, "node", "root", "size"]).filter(pa.array(found))

    signed = in_blocks(members, key).join(signatures.select("node", "size", "bits"), "node")
    alike = signed.groupBy(key, "i", "j").applyInArrow(run, f"{key} long, node long, root long, size long")
    alike = materialize(alike.distinct(), path)
    return alike.join(alike.groupBy(key).agg(F.sum(F.col("size") + TEXT_COST).alias("cost")), key)


def joined_crowds(crowds: DataFrame, key: str, folder: str) -> DataFrame:
    """The same ``crowds`` (``key, node, root, size, cost``), those that share texts joined where that is less work.

    Texts that are nearly similar share many rare shingles, and would be sent and compared again for each of them. A joined
    crowd holds all pairs of its parts. It is named by one of their keys.
    """
    def work_of_text(others: str, cost: str) -> Column:
        return F.col(others) + SENDING_COST * F.ceil(F.col(cost) / BLOCK_SHINGLES)

    crowds = crowds.join(crowds.groupBy(key).agg(F.min("node").alias("low"), F.count("*").alias("n")), key)
    links = crowds.where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()
    tops = components(links, folder).select(F.col("id").alias("node"), F.col("root").alias("top"))
    crowds = materialize(crowds.join(tops, "node", "left").withColumn("top", F.coalesce("top", "node")), f"{folder}/crowds")
    texts = crowds.select("top", "node", "root", "size").distinct()
    apart = crowds.groupBy("top").agg(F.sum(work_of_text("n", "cost")).alias("apart"), F.min(key).alias("name"))
    whole = texts.groupBy("top").agg(F.count("*").alias("n"), F.sum(F.col("size") + TEXT_COST).alias("whole"))
    less = F.col("n") * work_of_text("n", "whole") < F.col("apart")
    plans = materialize(apart.join(whole, "top").select("top", "name", "whole", less.alias("join")), f"{folder}/plans")
    joined = texts.join(plans.where("join"), "top").select(F.col("name").alias(key), "node", "root", F.col("whole").alias("cost"))
    return joined.union(crowds.join(plans.where("not join"), "top").select(key, "node", "root", "cost"))


def links_in_crowds(members: DataFrame, texts: DataFrame, key: str, width: int, percent: int) -> DataFrame:
    """``a, b`` for all similar texts of different groups that share a ``key`` (``members``: ``key, node, root, cost``).

    The members of a key are dealt to blocks, and a task compares two blocks on their full shingle sets. So no task takes
    more than two blocks, however many members a key has, and only links become rows.
    """
    dealt = in_blocks(members, key).join(texts.select("node", "text"), "node")

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets = shingle_sets(group["text"].combine_chunks(), width)
        nodes, roots, block = (group[name].to_numpy() for name in ("node", "root", "block"))
        sizes, counts = np.array([len(s) for s in sets]), common_counts(sets)
        alone = group["i"][0].as_py() == group["j"][0].as_py()
        found = [np.zeros((0, 2), np.int64)]
        for at, row in enumerate(counts):
            both = row[at + 1:].astype(np.int64)
            fits = (100 * both >= percent * (sizes[at] + sizes[at + 1:] - both)) & (roots[at + 1:] != roots[at])
            if not alone:  # pairs within a block are compared once, where it meets itself
                fits &= block[at + 1:] != block[at]
            other = nodes[at + 1:][fits]
            found.append(np.stack([np.minimum(other, nodes[at]), np.maximum(other, nodes[at])], axis=1))
        links = np.concatenate(found)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return dealt.groupBy(key, "i", "j").applyInArrow(run, "a long, b long").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id, root`` for every linked id, where root is the smallest id it can reach.

    Links are re-hung on ever smaller neighbours, larger ones first and then smaller ones, until each id
    hangs on its root. No task gathers the neighbours of an id.
    """
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
    for step in count():
        both = edges.union(edges.select("root", "id"))
        lowest = materialize(both.groupBy("id").agg(F.least("id", F.min("root")).alias("low")), f"{folder}/low-{step}")
        hung = both.join(lowest, "id").where("root > id").select(F.col("root").alias("id"), F.col("low").alias("root"))
        hung = materialize(hung.distinct(), f"{folder}/hung-{step}")
        lowest = hung.groupBy("id").agg(F.min("root").alias("low"))
        moved = hung.join(lowest, "id").where("root != low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        edges = materialize(moved.union(lowest).distinct(), f"{folder}/edges-{step}")
        ends = edges.select("id", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("root", F.lit(0), F.lit(1)))
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1").isEmpty():
            return edges  # no id hangs on two others, or on one and holds another


def with_links(roots: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``id, root`` after new links joined some of the groups in ``roots``; only the groups they touch are searched."""
    between = links
    for end in ("a", "b"):
        between = (between.join(roots.select(F.col("id").alias(end), "root"), end, "left")
                   .withColumn(end, F.coalesce("root", end)).drop("root"))
    moved = components(materialize(between.where("a != b").distinct(), f"{folder}/between"), folder)
    kept = (roots.join(moved.select(F.col("id").alias("root"), F.col("root").alias("low")), "root", "left")
            .select("id", F.coalesce("low", "root").alias("root")))
    return materialize(kept.union(moved), f"{folder}/roots")


def remaining_pairs(members: DataFrame, texts: DataFrame, signatures: DataFrame, width: int, percent: int,
                    folder: str) -> tuple[DataFrame, DataFrame | None]:
    """``a, b`` for all pairs that may still link different groups of a bucket (``members``: ``key, node, root, size``).

    The second table holds links that are already found, between texts whose rare shingles many others share.
    """
    sizes = (members.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("key", (F.col("n") <= FEW).alias("few")))
    still = materialize(members.join(sizes, "key"), f"{folder}/open")
    pairs, _ = pairs_between(still.where("few").select("key", "node", "root", "size", F.lit(True).alias("first")),
                             "key", percent, f"{folder}/few")
    crowd = materialize(still.where("not few").select("node", "root", "size").distinct(), f"{folder}/crowd")
    total = crowd.agg(F.sum("size")).first()[0]
    if total is None:
        return pairs, None
    crowd = materialize(texts.select(F.col("doc_id").alias("node"), "text").join(crowd, "node"), f"{folder}/crowd-texts")
    common = common_shingles(crowd, width, max(2, total // (COUNTED * COMMON)))
    rarest = rarest_shingles(crowd, width, percent, common)
    rare_pairs, crowded = pairs_between(rarest, "shingle", percent, f"{folder}/rarest")
    crowded = alike_in_crowds(crowded, signatures, "shingle", f"{folder}/crowd-alike")
    crowded = joined_crowds(crowded, "shingle", f"{folder}/crowd-joined")
    links = materialize(links_in_crowds(crowded, crowd, "shingle", width, percent), f"{folder}/crowd-links")
    return pairs.union(rare_pairs).distinct(), links


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when ``percent`` of the union of their distinct ``width``-word shingles is
    common; ``component_id`` is the smallest ``doc_id`` reachable over links and only that one is kept.
    ASCII case is ignored. A text with fewer words is one shingle; a null or blank text has none and is
    linked with nothing. Rows with a null id are never linked and are kept. Rows that repeat an id count
    as one document. An empty table gives an empty result; other columns are ignored.

    All texts that share a bucket and a rare shingle are compared, which takes time with the square of the largest
    set of texts that are nearly similar enough. Sketches are made for a ``percent`` of 80 or more.
    """
    if percent < 80:
        raise ValueError("sketches find similarities of 80 % or more only")
    folder = work.run_dir(docs.sparkSession, "near-dedup")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    all_sketches = work.materialize(sketches(docs, width), f"{folder}/sketches")

    # Equal sets are one node from here on, named by their smallest id.
    filled = all_sketches.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy("digest").agg(F.min("doc_id").alias("node")), f"{folder}/classes")
    nodes = filled.join(classes, "digest").where("doc_id = node").dropDuplicates(["node"])

    signatures = materialize(nodes.select("node", F.col("n_shingles").alias("size"), "bits", "bands"), f"{folder}/nodes")
    keyed = signatures.select("node", "size", F.explode("bands").alias("key"))
    shared = materialize(keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                         .where("low < high").select("key"), f"{folder}/shared")
    buckets = materialize(keyed.join(shared, "key"), f"{folder}/buckets")
    texts = materialize(docs.join(buckets.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
                        .dropDuplicates(["doc_id"]), f"{folder}/texts")

    tried = crowd_links = None
    roots = docs.sparkSession.sql("SELECT 0L AS id, 0L AS root WHERE false")
    for turn in range(CENTRE_TURNS + 1):
        members = (buckets.join(roots.select(F.col("id").alias("node"), "root"), "node", "left")
                   .withColumn("root", F.coalesce("root", "node")))
        if turn < CENTRE_TURNS:
            ranks = [F.xxhash64("node", "key", F.lit(f"{turn}-{i}")) for i in range(CENTRES)] if turn else [F.col("node")]
            centres = (members.groupBy("key")
                       .agg(F.array(*[F.min(F.struct(rank.alias("rank"), "node", "root", "size")) for rank in ranks]).alias("centres"),
                            F.min("root").alias("low"), F.max("root").alias("high"))
                       .where("low < high").select("key", "centres"))
            centres = materialize(centres, f"{folder}/centres-{turn}")
            fits = F.filter("centres", lambda c: (c.root != F.col("root")) & similar_sizes("size", c.size, percent))
            pairs = members.join(centres, "key").select("node", F.explode(fits).alias("centre"))
            if turn:
                pairs = pairs.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()
            else:  # one link per document joins most groups before anything else is compared
                pairs = pairs.groupBy(F.col("node").alias("b")).agg(F.min("centre.node").alias("a")).select("a", "b")
        else:
            pairs, crowd_links = remaining_pairs(members, texts, signatures, width, percent, folder)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = materialize(pairs, f"{folder}/candidates-{turn}")
        tried = pairs if tried is None else tried.union(pairs)
        pairs = (pairs.join(signatures.select(F.col("node").alias("a"), F.col("bits").alias("bits_a")), "a")
                 .join(signatures.select(F.col("node").alias("b"), F.col("bits").alias("bits_b")), "b")
                 .where(different_bins("bits_a", "bits_b") <= MAX_DIFFERENT).select("a", "b"))
        pairs = materialize(pairs, f"{folder}/pairs-{turn}")
        with_texts = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                      .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
        found = confirmed(with_texts, width, percent)
        found = materialize(found if crowd_links is None else found.union(crowd_links), f"{folder}/links-{turn}")
        if not found.isEmpty():
            roots = with_links(roots, found, f"{folder}/components-{turn}")

    known = (classes.join(roots.select(F.col("id").alias("node"), "root"), "node", "left")
             .select("digest", F.coalesce("root", "node").alias("root")))
    known = materialize(known, f"{folder}/known")
    linked = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return (all_sketches.select("doc_id", "n_shingles", "digest").join(known, "digest", "left")
            .select("doc_id", "n_shingles", linked.alias("component_id"),
                    F.col("doc_id").eqNullSafe(linked).alias("kept")))
