"""Toxicity by a weighted lexicon: folded texts are matched against all entries at once (Aho-Corasick).

Folding turns look-alike letters and digits written for letters back into plain letters, so ``1D10T``
matches ``idiot``. Entries match at the start of a word. The weights of all matches, except those inside
exception phrases, are summed and divided by the square root of the number of words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwindow.llm.words import BASE, mix

#: Most labelled texts the lexicon is learned from; they are chosen by a hash of their id.
TRAINING_ROWS = 10_000
STEM_SIZES = range(4, 9)
MOST_PER_TEXT, LEAST_TEXTS, LEAST_RATIO = 10, 8, 7.5

LOOK_ALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k",
               "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "τ": "t",
               "ε": "e", "ı": "i", "ɑ": "a", "ɡ": "g", "ʟ": "l"}
DIGIT_LETTERS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a"}

DEFAULT_LEXICON = dict.fromkeys(
    ["idiot", "moron", "stupid", "loser", "scum", "worthless", "pathetic", "disgusting", "trash", "clown", "imbecile",
     "cretin", "dumbass", "jackass", "asshole", "bastard", "bitch", "retard"], 3.0)
DEFAULT_EXCEPTIONS = ("clownfish", "clown fish", "trash can", "trash bag", "trash bin")


@dataclass
class Lexicon:
    """Entries with weights, phrases inside which matches do not count, and the density that scores 0.5."""

    weights: dict[str, float] = field(default_factory=lambda: dict(DEFAULT_LEXICON))
    exceptions: tuple[str, ...] = DEFAULT_EXCEPTIONS
    cut: float = 0.05


@lru_cache(maxsize=1)
def folding() -> np.ndarray:
    """For every character its folded letter, or a space for what is no letter."""
    table = np.full(0x110000, ord(" "), "<u4")
    for i in range(0x110000):
        char = chr(i)
        if char.isalpha():
            lower = char.lower()
            lower = lower if len(lower) == 1 else char
            wide = chr(ord(lower) - 0xFEE0) if "ａ" <= lower <= "ｚ" else lower
            table[i] = ord(LOOK_ALIKES.get(wide, wide))
    for digit, letter in DIGIT_LETTERS.items():
        table[ord(digit)] = ord(letter)
    return table


def folded(text: str) -> str:
    """The folded text with a space before each word; runs of spaces count as one."""
    chars = folding()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")]
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 32) | (chars[:-1] != 32)
    return chars[keep].tobytes().decode("utf-32-le", "surrogatepass")


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        machine.add_word(" " + folded(entry).strip(), (len(entry), weight))
    for phrase in lexicon.exceptions:
        machine.add_word(folded(phrase).rstrip(), (len(phrase), None))
    machine.make_automaton()
    return machine


def density(text: str, machine: ahocorasick.Automaton) -> float:
    """Summed weight of the matches outside exception phrases over the square root of the number of words."""
    text = folded(text)
    hits = list(machine.iter(text)) if len(machine) else []
    if not hits:
        return 0.0
    safe = [(end - size, end) for end, (size, weight) in hits if weight is None]
    total = sum(weight for end, (size, weight) in hits
                if weight is not None and not any(a <= end - size and end <= b for a, b in safe))
    return total / math.sqrt(max(1, text.count(" ") - 1))


def copies_left_out(examples: list[tuple[list[str], int]]) -> list[tuple[list[str], int]]:
    """The examples without near copies, whose accidental words would look like signs of their label."""
    seen, kept = set(), []
    for words, label in examples:
        hashes = np.array([hash_of(word) for word in set(words)], np.uint64)
        mins = [int(mix(hashes ^ np.uint64(i * BASE % (1 << 64))).min()) if words else 0 for i in range(8)]
        keys = [(i, mins[i], mins[i + 1]) for i in range(0, 8, 2)]
        if not any(key in seen for key in keys):
            kept.append((words, label))
        seen.update(keys)
    return kept


def hash_of(word: str) -> int:
    return int.from_bytes(word.encode("utf-8", "surrogatepass")[:16].ljust(8, b"\0"), "little") % ((1 << 61) - 1)


def learned_weights(examples: list[tuple[list[str], int]]) -> dict[str, float]:
    """Word beginnings that are far more frequent in texts of label 1, with the logarithm of how much more.

    One text adds at most ``MOST_PER_TEXT`` occurrences, and a beginning must occur in ``LEAST_TEXTS`` texts of
    label 1. The shortest one stands for all longer ones.
    """
    counts, texts, sizes = {0: Counter(), 1: Counter()}, Counter(), Counter()
    for words, label in examples:
        found = Counter(word[:size] for word in words for size in STEM_SIZES if len(word) >= size)
        for stem, n in found.items():
            counts[label][stem] += min(n, MOST_PER_TEXT)
        texts.update(found.keys() if label else ())
        sizes[label] += 1
    weights: dict[str, float] = {}
    for stem in sorted(texts, key=lambda stem: (len(stem), stem)):
        if texts[stem] >= LEAST_TEXTS and sizes[0] and not any(stem[:size] in weights for size in STEM_SIZES):
            ratio = (counts[1][stem] + 0.5) / sizes[1] / ((counts[0][stem] + 0.5) / sizes[0])
            if ratio >= LEAST_RATIO:
                weights[stem] = math.log(ratio)
    return weights


def best_cut(densities: list[float], labels: list[int]) -> float:
    """The density that parts the labels with the fewest errors, halfway between its neighbours."""
    order = sorted(zip(densities, labels))
    errors = sum(1 for d, label in order if (d > 0) != bool(label))
    best, cut, low = errors, (min((d for d, _ in order if d > 0), default=0.1)) / 2, 0.0
    for d, label in order:
        if d > 0:
            errors += 1 if label else -1
            if errors < best:
                best, cut = errors, d * 1.0001
    return cut


def learn(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn entry weights and the cut from at most ``training_rows`` texts with a 0 or 1 in ``labels`` (``doc_id, label``).

    The default entries stay unless the labelled texts without toxicity use them.
    """
    chosen = (labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["doc_id"], row["label"], row["text"] or "") for batch in batches for row in batch.to_pylist())
        examples = [(folded(text).split(), label) for _, label, text in rows]
        weights = learned_weights(copies_left_out(examples))
        clean = Counter(word[:size] for words, label in examples if not label for word in set(words) for size in range(3, 12))
        weights |= {entry: weight for entry, weight in DEFAULT_LEXICON.items()
                    if clean[entry] <= 1 + len(examples) / 1000 and not any(entry.startswith(stem) for stem in weights)}
        machine = automaton(Lexicon(weights))
        cut = best_cut([density(text, machine) for *_, text in rows], [label for _, label, _ in rows]) if rows else Lexicon().cut
        yield pa.RecordBatch.from_arrays([pa.array([*weights, ""]), pa.array([*weights.values(), cut])], ["entry", "weight"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1)
             .select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(fit, "entry string, weight double").collect())
    weights = {row["entry"]: row["weight"] for row in found}
    return Lexicon(cut=weights.pop("", Lexicon().cut), weights=weights)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``density`` for every row, from its whole text.

    A text whose weighted density equals the lexicon's cut scores 0.5; without matches, or null or empty, 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, cut = automaton(shared.value), shared.value.cut
        for batch in batches:
            found = np.array([density(text.as_py() or "", machine) for text in batch.column(1)], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found / (found + cut)), pa.array(found)], ["doc_id", "score", "density"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, density double")
