"""Language identification by interpolated Kneser-Ney character models, one per language.

Trigrams of letters are counted over all labelled texts. Each language's smoothed log-probabilities are
kept in arrays sorted by hash. A text gets the language with the lowest cross-entropy per letter; it is
rejected when even that one is far above what the model expects of its own language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwindow.llm.words import mix
from tickwindow.work import materialize, run_dir

DISCOUNT = 0.75
PIECE = 1 << 20
DENSE = 1 << 22
CHAR = 21
LOW = (1 << CHAR) - 1
TABLES = ("three", "back_two", "two", "back_one", "one", "other")
#: A text is rejected when its cross-entropy is above the expected one by this share and this many standard errors.
REJECT_SHARE, REJECT_ERRORS = 0.35, 6.0
EVIDENCE = 25


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct letter trigrams, and for each occurrence its trigram and row, in bounded pieces of the column.

    Texts are lower-cased and every run of other characters becomes one space; a space leads each text.
    """
    texts, rows, size = [], [], 0
    for row, text in enumerate(column):
        text = text.as_py() or ""
        for at in range(0, len(text), PIECE):
            texts.append(f" {text[at:at + PIECE].lower()} ")
            rows.append(row)
            size += len(texts[-1])
            if size >= PIECE:
                yield _trigrams(texts, rows)
                texts, rows, size = [], [], 0
    if texts:
        yield _trigrams(texts, rows)


def _trigrams(texts: list[str], rows: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    chars = np.where(letters()[chars], chars, 32)
    sizes = np.array([len(text) for text in texts])
    part = np.repeat(np.arange(len(texts)), sizes)
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 32) | (chars[:-1] != 32) | (part[1:] != part[:-1])
    chars, part = chars[keep], part[keep]
    whole = part[2:] == part[:-2]
    present = np.zeros(0x110000, bool)
    present[chars] = True
    alphabet = np.flatnonzero(present)
    size = len(alphabet)
    if size**3 <= DENSE:  # number the trigrams directly; a large alphabet needs a sort
        number = np.zeros(0x110000, np.int32)
        number[alphabet] = np.arange(size)
        small = number[chars]
        codes = ((small[:-2] * size + small[1:-1]) * size + small[2:])[whole]
        seen = np.flatnonzero(np.bincount(codes, minlength=size**3))
        place = np.zeros(size**3, np.int32)
        place[seen] = np.arange(len(seen))
        a, b, c = alphabet[seen // size**2], alphabet[seen // size % size], alphabet[seen % size]
        return a << 2 * CHAR | b << CHAR | c, place[codes], np.array(rows)[part[2:][whole]]
    wide = chars.astype(np.int64)
    grams, inverse = np.unique((wide[:-2] << 2 * CHAR | wide[1:-1] << CHAR | wide[2:])[whole], return_inverse=True)
    return grams, inverse, np.array(rows)[part[2:][whole]]


def count_trigrams(texts: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all of ``texts`` (``text, lang``), with one row per partition, language and trigram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, pd.Series] = {}
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            names, code = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for grams, inverse, rows in trigrams(batch.column(0)):
                counts = np.bincount(code[rows].astype(np.int64) * len(grams) + inverse, minlength=len(names) * len(grams))
                for name, row in zip(names, counts.reshape(len(names), -1)):
                    some = np.flatnonzero(row)
                    new = pd.Series(row[some], grams[some])
                    totals[name] = totals[name].add(new, fill_value=0) if name in totals else new
        for name, counts in totals.items():
            if len(counts):
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(counts)), pa.array(counts.index.to_numpy(np.int64)),
                                                  pa.array(counts.to_numpy(np.int64))], ["lang", "gram", "n"])

    parts = texts.select("text", "lang").mapInArrow(run, "lang string, gram long, n long")
    return parts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def hashed(keys: np.ndarray) -> np.ndarray:
    return mix(np.asarray(keys).astype(np.uint64) + np.uint64(1)).view(np.int64)


def kneser_ney(grams: np.ndarray, n: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Log-probabilities of seen trigrams, pairs and letters, and the log-weights of their contexts for unseen ones.

    Shorter n-grams are weighed by how many different letters come before them, not by how often they occur.
    """
    def level(keys: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        contexts, at, kinds = np.unique(keys >> CHAR, return_inverse=True, return_counts=True)
        totals = np.bincount(at, counts)
        back = DISCOUNT * kinds / totals
        return np.maximum(counts - DISCOUNT, 0) / totals[at] + back[at] * lower, contexts, back

    pairs, before = np.unique(grams & (1 << 2 * CHAR) - 1, return_counts=True)
    ones, ones_before = np.unique(pairs & LOW, return_counts=True)
    rest = DISCOUNT * len(ones) / len(pairs) / (len(ones) + 1)
    one = np.maximum(ones_before - DISCOUNT, 0) / len(pairs) + rest
    two, context_one, back_one = level(pairs, before, one[np.searchsorted(ones, pairs & LOW)])
    three, context_two, back_two = level(grams, n, two[np.searchsorted(pairs, grams & (1 << 2 * CHAR) - 1)])
    bits = -np.log(three)
    mean = np.average(bits, weights=n)
    deviation = np.sqrt(np.average((bits - mean) ** 2, weights=n))
    tables = {"three": (grams, three), "back_two": (context_two, back_two), "two": (pairs, two),
              "back_one": (context_one, back_one), "one": (ones, one)}
    model = {}
    for name, (keys, values) in tables.items():
        keys = hashed(keys)
        order = np.argsort(keys)
        model[name] = keys[order], np.log(values[order]).astype(np.float32)
    model["other"] = np.arange(3), np.array([np.log(rest), mean, deviation], np.float32)
    return model


def looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
    wanted = hashed(keys)
    at = np.minimum(np.searchsorted(table[0], wanted), len(table[0]) - 1)
    return np.where(table[0][at] == wanted, table[1][at], missing)


def log_probability(model: dict, grams: np.ndarray) -> np.ndarray:
    """The log-probability of each trigram's last letter after the first two."""
    one = looked_up(model["one"], grams & LOW, model["other"][1][0])
    two = looked_up(model["two"], grams & (1 << 2 * CHAR) - 1, looked_up(model["back_one"], grams >> CHAR & LOW, 0.0) + one)
    return looked_up(model["three"], grams, looked_up(model["back_two"], grams >> CHAR, 0.0) + two)


def train(texts: DataFrame) -> str:
    """Write a model for each ``lang`` of ``texts`` (``text, lang``) that has letters, and return the table's path.

    All texts are counted; rows with a null language are left out. One task gathers the distinct trigrams of a
    language and nothing else. Their number depends on its alphabet and stops growing long before the texts do. An
    empty table gives a table without models.
    """
    folder = run_dir(texts.sparkSession, "language-id")
    counts = materialize(count_trigrams(texts.where("lang is not null")), f"{folder}/trigrams")

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("gram")
        model = kneser_ney(group["gram"].to_numpy(), group["n"].to_numpy(np.float64))
        return pd.concat([pd.DataFrame({"lang": group["lang"].iloc[0], "part": name, "key": keys, "value": values})
                          for name, (keys, values) in model.items()])

    path = f"{folder}/models"
    materialize(counts.groupBy("lang").applyInPandas(build, "lang string, part string, key long, value float"), path)
    return path


@lru_cache(maxsize=1)
def load(path: str) -> dict[str, dict]:
    """The models that ``train`` wrote, read once by each Python worker."""
    system, inner = fs.FileSystem.from_uri(path)
    rows = dataset.dataset(inner, filesystem=system, format="parquet").to_table().to_pandas(categories=["lang", "part"])
    models: dict[str, dict] = {}
    for (lang, name), part in rows.groupby(["lang", "part"], observed=True):
        part = part.sort_values("key")
        models.setdefault(lang, {})[name] = part["key"].to_numpy(), part["value"].to_numpy()
    return models


def identify(docs: DataFrame, models: str) -> DataFrame:
    """``doc_id, lang, score, cross_entropy, rejected`` for every row, from its whole text and the table at ``models``.

    ``score`` is the probability of the language among the learned ones, on the evidence of at most
    ``EVIDENCE`` letters, so that it stays below 1 for close languages. A text that is null or has no
    letter gets language ``und``, score 0 and is rejected; so is every text when there are no models.
    Repeated rows are each identified, other columns are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_models = load(models)
        names = sorted(known_models)
        expected = np.array([known_models[name]["other"][1][1:] for name in names]).reshape(-1, 2)
        for batch in batches:
            size = len(batch)
            total, n = np.zeros((len(names) or 1, size)), np.zeros(size)
            for grams, inverse, rows in trigrams(batch.column(1)):
                n += np.bincount(rows, minlength=size)
                for i, name in enumerate(names):
                    total[i] += np.bincount(rows, log_probability(known_models[name], grams)[inverse], size)
            entropy = -total / np.maximum(n, 1)
            best, columns = entropy.argmin(axis=0), np.arange(size)
            lowest = entropy[best, columns]
            score = 1 / np.exp(-(entropy - lowest) * np.minimum(n, EVIDENCE)).sum(axis=0)
            known = (n > 0) & bool(names)
            mean, deviation = (expected[best] if names else np.zeros((size, 2))).T
            far = lowest > mean * (1 + REJECT_SHARE) + REJECT_ERRORS * deviation / np.sqrt(np.maximum(n, 1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([names[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                pa.array(np.where(known, score, 0.0)), pa.array(np.where(known, lowest, 0.0)), pa.array(far | ~known)],
                ["doc_id", "lang", "score", "cross_entropy", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang string, score double, cross_entropy double, rejected boolean")
