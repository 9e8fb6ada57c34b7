"""Near-duplicate embeddings: a pivot-permutation index, searched through inverted lists of near pivots.

Each vector is described by its nearest reference points (pivots), in order. It stands in the inverted lists
of the first few of them. Vectors of one list that have enough pivots in common are candidates, and the cosine
of every candidate is computed from the full vectors. A pair that meets in several lists counts in one of
them only, so each list returns sums per vector instead of pairs. Long lists are dealt out as pairs of blocks.

Pivots are vectors far apart from each other, picked from a bounded sample; every vector is indexed. The
number of pivots grows with the square root of the number of vectors, up to ``MOST_PIVOTS``. Two vectors at a
cosine of exactly 0.95 share a list with a probability of about 0.97 for 500 pivots in 64 dimensions, closer
ones nearly always.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwindow.llm.near_dedup import components, materialize
from tickwindow.work import run_dir

MOST_PIVOTS = 8192
#: Sampled vectors for each pivot that is picked from them.
SAMPLED = 8
#: Pivots that describe a vector, those in whose lists it stands, and those that candidates have in common.
NEAREST, LISTS, IN_COMMON = 8, 3, 3
#: Least members of a block of a split list.
BLOCK = 1024
#: Rows compared with a block at once.
STEP = 512
DESCRIBED = "digest binary, vec_id long, n long, size int, near array<int>, vector binary"
LINKED = "digest binary, vec_id long, n_links long, root long"


def vectors_of(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The usable vectors of a list column and their rows: not null or zero, all components finite."""
    column = column.cast(pa.large_list(column.type.value_type))
    rows, found = [], []
    values = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)  # null reads as NaN
    offsets, present = column.offsets.to_numpy(), column.is_valid().to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(present):
        vector = values[offsets[row]:offsets[row + 1]]
        if np.isfinite(vector).all() and vector.any():
            rows.append(row)
            found.append(vector)
    return np.array(rows, np.int64), found


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled by their largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pick_pivots(vectors: DataFrame) -> np.ndarray:
    """Reference points far apart from each other, each the farthest of a sample from those picked before.

    Shorter vectors of the sample are filled up with zeros.
    """
    wanted = min(MOST_PIVOTS, max(64, 2 * isqrt(vectors.count())))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED * wanted).select("embedding").toArrow()
    found = [vector for chunk in sample.column(0).chunks for vector in vectors_of(chunk)[1]]
    if not found:
        return np.zeros((0, 1))
    filled = np.zeros((len(found), max(map(len, found))))
    for row, vector in enumerate(found):
        filled[row, :len(vector)] = vector
    filled = unit(filled)
    picked, closest = [0], filled @ filled[0]
    while len(picked) < min(wanted, len(filled)) and closest.min() < 0.95:
        picked.append(int(closest.argmin()))
        closest = np.maximum(closest, filled @ filled[picked[-1]])
    return filled[picked]


def described(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector with its nearest pivots, nearest first; copies in one batch are one row with their number ``n``."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = shared.value
        for batch in batches:
            rows, found = vectors_of(batch.column(1))
            ids, classes = batch.column(0).to_pylist(), {}
            for row, vector in zip(rows, found):
                data = vector.tobytes()
                known = classes.setdefault(data, [vector, ids[row], 0])
                known[1] = min(known[1], ids[row])
                known[2] += 1
            for size in {len(vector) for vector, _, _ in classes.values()}:
                same = [(data, *known) for data, known in classes.items() if len(known[0]) == size]
                wide = min(size, points.shape[1])
                near = np.argsort(-(unit(np.array([vector for _, vector, _, _ in same]))[:, :wide] @ points[:, :wide].T),
                                  axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([hashlib.blake2b(data, digest_size=16).digest() for data, *_ in same], pa.binary()),
                    pa.array([i for *_, i, _ in same], pa.int64()), pa.array([n for *_, n in same], pa.int64()),
                    pa.array(np.full(len(same), size, np.int32)),
                    pa.ListArray.from_arrays(np.arange(len(same) + 1, dtype=np.int32) * near.shape[1], near.reshape(-1)),
                    pa.array([packed(vector) for _, vector, _, _ in same], pa.binary())],
                    ["digest", "vec_id", "n", "size", "near", "vector"])

    return vectors.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(run, DESCRIBED)


def packed(vector: np.ndarray) -> bytes:
    """The components in single precision where that loses nothing, else in double precision."""
    short = vector.astype(np.float32)
    return (short if (short == vector).all() else vector).tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, np.float32 if len(data) == 4 * size else np.float64).astype(np.float64)


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest member of each member's group, after the groups of ``a`` and ``b`` were joined."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def links_of_list(least: float):
    """The function that finds the links between two blocks of one list (or within a block)."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        size, pivot, left_block, right_block = (value.as_py() for value in key)
        digests = np.array(table["digest"].to_pylist(), dtype="S16")
        # Copies from several batches are one member; members are in the order of their smallest ids.
        _, first, member = np.unique(digests, return_index=True, return_inverse=True)
        ids, n = np.full(len(first), np.iinfo(np.int64).max), np.zeros(len(first), np.int64)
        np.minimum.at(ids, member, table["vec_id"].to_numpy())
        np.add.at(n, member, table["n"].to_numpy())
        order = np.argsort(ids, kind="stable")
        first, ids, n = first[order], ids[order], n[order]
        kept = table.take(pa.array(first))
        near = np.array(kept["near"].to_pylist(), np.int64)
        vectors = unit(np.array([unpacked(data, size) for data in kept["vector"].to_pylist()]))
        block = kept["block"].to_numpy()
        left, right = np.flatnonzero(block == left_block), np.flatnonzero(block == right_block)
        pivots, local = np.unique(near, return_inverse=True)
        local = local.reshape(near.shape)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(left), STEP):
            rows = left[at:at + STEP]
            described_by = np.zeros((len(rows), len(pivots)), np.uint8)
            described_by[np.arange(len(rows))[:, None], local[rows]] = 1
            common = sum(described_by[:, local[right, i]] for i in range(near.shape[1]))
            a, b = np.nonzero((common >= min(IN_COMMON, near.shape[1])) & (vectors[rows] @ vectors[right].T >= least))
            a, b = rows[a], right[b]
            same = near[a, :LISTS, None] == near[b, None, :LISTS]
            owner = np.where(same.any(axis=2), near[a, :LISTS], MOST_PIVOTS).min(axis=1, initial=MOST_PIVOTS)
            mine = (a != b) & (owner == pivot)
            a, b = a[mine], b[mine]
            np.add.at(links, a, n[b])
            if left_block != right_block:
                np.add.at(links, b, n[a])
            root = joined(root, a, b)
        linked = pa.array(np.flatnonzero(links))
        return pa.table({"digest": kept["digest"].take(linked), "vec_id": pa.array(ids).take(linked),
                         "n_links": pa.array(links).take(linked), "root": pa.array(ids[root]).take(linked)})
    return run


def similar_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding``): ``vec_id, n_links, component_id, kept``.

    Vectors are linked at a cosine of ``least`` or more, in double precision. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest ``vec_id`` reachable over links, and only that one is
    kept. Vectors that are null, empty or zero or hold a null or non-finite component are linked with nothing,
    and so are rows without an id. Vectors of different lengths are never linked. Rows that repeat an id are
    vectors of their own that share it. An empty table gives an empty result; other columns are ignored.
    """
    folder = run_dir(vectors.sparkSession, "similar-vectors")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    known = described(vectors, pick_pivots(vectors))

    lists = known.select("size", "digest", F.explode(F.slice("near", 1, LISTS)).alias("pivot"))
    lists = materialize(lists.groupBy("size", "pivot").agg(F.approx_count_distinct("digest").alias("members")), f"{folder}/lists")
    usual = lists.agg(F.avg("members")).first()[0] or 0
    blocks = F.ceil(F.col("members") / max(BLOCK, int(2 * usual))).cast("int")
    # One row per pivot and vector length: small enough to be sent to every task.
    members = (known.withColumn("pivot", F.explode(F.slice("near", 1, LISTS)))
               .join(F.broadcast(lists.select("size", "pivot", blocks.alias("blocks"))), ["size", "pivot"])
               .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumns({"left_block": F.least("block", "other"), "right_block": F.greatest("block", "other")}))
    found = materialize(members.groupBy("size", "pivot", "left_block", "right_block")
                        .applyInArrow(links_of_list(least), LINKED), f"{folder}/links")

    copies = materialize(digests(vectors), f"{folder}/digests")
    classes = copies.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("node"), F.count("*").alias("n"))
    links = found.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    roots = components(found.where("vec_id != root").select(F.col("vec_id").alias("a"), F.col("root").alias("b")).distinct(),
                       f"{folder}/components")
    # Different vectors that share their smallest id also share their group.
    classes = (classes.join(links, "digest", "left").join(roots.withColumnRenamed("id", "node"), "node", "left")
               .select("digest", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                       F.coalesce("root", "node").alias("root")))
    classes = materialize(classes, f"{folder}/classes")
    component = F.coalesce("root", "vec_id")
    return (copies.join(classes, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def digests(vectors: DataFrame) -> DataFrame:
    """``vec_id, digest`` of every row; equal vectors have equal digests, unusable ones none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [None] * len(batch)
            ids = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            for row, vector in zip(*vectors_of(batch.column(1))):
                if ids[row]:
                    out[row] = hashlib.blake2b(vector.tobytes(), digest_size=16).digest()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["vec_id", "digest"])

    return vectors.mapInArrow(run, "vec_id long, digest binary")
