"""Phrases whose words stand together more often than their parts suggest.

Texts are split into pieces at punctuation marks and line ends, and pieces into words; phrases lie within a
piece. The counts of all frequent phrases form streams that Spark sorts and merges in lockstep: in prefix
order each phrase meets the counts of its leading words, in suffix order those of its trailing words, and both
orders tell a phrase the count of its most frequent extension by one word. No join builds a hash table.

Most phrases of a corpus occur a few times only. Before phrases are counted as text, their 64-bit hashes are
counted; a bitmap of fixed size marks the hashes that are frequent enough. A longer phrase is looked at only if
both phrases inside it are marked. Marks that collide let more phrases through to the exact counts, never less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwindow.llm.words import BASE, hash_spans, hash_words, mix, small_parts, text_bytes, word_spans
from tickwindow.work import materialize, run_dir

UNKNOWN = "und"
#: Bits of a hash that choose its mark. The bitmap takes 8 MB.
MARK_BITS = 26
#: Text whose phrase hashes make up one range, in bytes, and the fewest bits that choose a range.
RANGE_BYTES = 32 << 20
LEAST_RANGE_BITS = 8
#: Distinct hashes that a task holds before it passes them on.
MOST_HELD = 1 << 22
#: Ends a piece: . , ; : ! ? line feed, vertical tab, form feed and carriage return.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
#: Lower-cases A-Z and turns piece ends into spaces.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[PIECE_ENDS] = 32


class Phrases:
    """The phrases of the texts of one batch, by the index of their first word."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column(1))
        self.plain = PLAIN[data]
        self.starts, self.ends, firsts = word_spans(self.plain, offsets)
        self.row = np.repeat(np.arange(len(batch)), np.diff(firsts))
        self.piece = np.cumsum(PIECE_ENDS[data])[self.starts] if len(data) else self.starts
        self.hashes = hash_spans(self.plain, self.starts, self.ends)
        self.langs = batch.column(0).fill_null(UNKNOWN)
        lang_bytes, lang_offsets = text_bytes(self.langs)
        self.runs = {0: mix(hash_spans(lang_bytes, lang_offsets[:-1], lang_offsets[1:]))[self.row]}

    def hashes_of(self, size: int) -> np.ndarray:
        """The hash of the language and ``size`` words from each word on, across pieces too."""
        if size not in self.runs:
            shorter = self.hashes_of(size - 1)
            shorter = shorter[:-1] if size > 1 else shorter
            self.runs[size] = mix(shorter * np.uint64(BASE) + self.hashes[size - 1:])
        return self.runs[size]

    def within_pieces(self, size: int) -> np.ndarray:
        """The words that start a phrase of ``size`` words of one piece."""
        last = max(len(self.starts) - size + 1, 0)
        back = slice(size - 1, size - 1 + last)
        return np.flatnonzero((self.row[:last] == self.row[back]) & (self.piece[:last] == self.piece[back]))


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - MARK_BITS)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def marked_phrases(phrases: Phrases, size: int, marks: np.ndarray) -> np.ndarray:
    """The first words of phrases of ``size`` words whose two shorter phrases are both marked."""
    at = phrases.within_pieces(size)
    shorter = phrases.hashes_of(size - 1)
    return at[is_marked(marks, shorter[at]) & is_marked(marks, shorter[at + 1])]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key in rising order with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[firsts], np.add.reduceat(counts[order], firsts) if len(keys) else counts


def packed(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rising keys as one row per range, of four bytes a key; only keys that occur more than once carry a count."""
    for chosen in (counts == 1, counts > 1):
        part, n = keys[chosen], counts[chosen]
        ranges, firsts = np.unique(part >> np.uint64(32), return_index=True)
        ends = np.append(firsts, len(part)).astype(np.int32)
        low, n = part.astype(np.uint32), n if len(n) and n[0] > 1 else n[:0]
        yield pa.RecordBatch.from_arrays([
            pa.array(ranges.astype(np.int64)),
            pa.Array.from_buffers(pa.binary(), len(ranges), [None, pa.py_buffer(ends * 4), pa.py_buffer(low)]),
            pa.Array.from_buffers(pa.binary(), len(ranges), [None, pa.py_buffer(ends * 8 if len(n) else ends * 0), pa.py_buffer(n)]),
        ], ["range", "keys", "counts"])


def frequent_hashes(texts: DataFrame, sizes: tuple[int, ...], least: int, marks: np.ndarray | None, range_bits: int) -> np.ndarray:
    """A bitmap of the phrase hashes of ``sizes`` words that occur ``least`` times, added to ``marks``.

    The first ``range_bits`` bits of a hash choose its range, the next 32 stand for it there. Tasks sum their counts and pass
    them on packed by range; each range is summed by itself.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks)
    unused = np.uint64(32 - range_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in (part for batch in batches for part in small_parts(batch, 1)):
            phrases = Phrases(batch)
            for size in sizes:
                at = phrases.within_pieces(size) if shared.value is None else marked_phrases(phrases, size, shared.value)
                some, n = np.unique(phrases.hashes_of(size)[at] >> unused, return_counts=True)
                keys.append(some)
                counts.append(n)
                held += len(some)
            if held > MOST_HELD:
                some, n = summed(np.concatenate(keys), np.concatenate(counts))
                keys, counts, held = [some], [n], len(some)
                if held > MOST_HELD // 2:
                    yield from packed(some, n)
                    keys, counts, held = [], [], 0
        if held:
            yield from packed(*summed(np.concatenate(keys), np.concatenate(counts)))

    def frequent(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part, np.uint32) for part in rows["keys"].to_pylist()]
        counts = [np.frombuffer(n, np.int64) if n else np.ones(len(part), np.int64) for part, n in zip(parts, rows["counts"].to_pylist())]
        low, n = summed(np.concatenate(parts), np.concatenate(counts))
        hashes = (np.uint64(key[0].as_py() << 32) | low[n >= least].astype(np.uint64)) << unused
        place = hashes >> np.uint64(64 - MARK_BITS)
        words, firsts = np.unique(place >> np.uint64(6), return_index=True)
        bits = np.uint64(1) << (place & np.uint64(63))
        bits = np.bitwise_or.reduceat(bits, firsts) if len(firsts) else bits
        return pa.table({"word": words.astype(np.int64), "bits": bits.view(np.int64)})

    rows = (texts.mapInArrow(run, "range long, keys binary, counts binary").groupBy("range")
            .applyInArrow(frequent, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(1 << (MARK_BITS - 6), np.uint64) if marks is None else marks.copy()
    out[rows["word"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return out


def phrase_counts(texts: DataFrame, longest: int, marks: np.ndarray) -> DataFrame:
    """``lang, phrase, size, a``: exact counts of marked phrases; the phrase of size 0 counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in small_parts(batch, 1)):
            phrases = Phrases(batch)
            lengths = phrases.ends - phrases.starts
            letters = phrases.plain[np.repeat(phrases.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
            words = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)])),
                                                     pa.py_buffer(letters)).dictionary_encode()
            langs = phrases.langs.dictionary_encode()
            word, lang = words.indices.to_numpy().astype(np.int64), langs.indices.to_numpy().astype(np.int64)[phrases.row]
            groups = lang  # equal numbers stand for equal phrases, of one word more in each turn
            for size in range(longest + 1):
                if size:
                    _, groups = np.unique(groups[:len(word) - size + 1] * len(words.dictionary) + word[size - 1:], return_inverse=True)
                    at = phrases.within_pieces(size)
                    at = at[is_marked(shared.value, phrases.hashes_of(size)[at])]
                else:
                    at = np.arange(len(word))
                _, first, n = np.unique(groups[at], return_index=True, return_counts=True)
                first = at[first]
                parts = [words.dictionary.take(pa.array(word[first + i])) for i in range(size)]
                text = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if parts else pa.array([""] * len(first), pa.large_string())
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(lang[first])).cast(pa.string()), text.cast(pa.string()),
                    pa.array(np.full(len(first), size, np.int32)), pa.array(n)], ["lang", "phrase", "size", "n"])

    return (texts.mapInArrow(run, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a")))


def part_of(words: str, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def merged(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Two streams sorted by language and ``key``, merged in lockstep."""
    return left.join(right.hint("merge"), ["lang", key], how)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Candidates are phrases of 2 to ``longest`` words that occur ``a`` >= ``least`` times. Cutting one in two gives
    the counts ``l`` and ``r`` of its parts and the score a * a / (l * r) in millionths, rounded down; the cut with
    the lowest score counts, of equal ones the first. ``n`` counts all words of the language. Candidates inside a
    longer one that has at least ``covered`` per cent of their count are left out. Order: score, then ``a``, both
    falling, then the phrase.

    ASCII case is ignored. A null text counts as empty, a null language as ``und``. Repeated rows count each; ids and
    other columns are ignored. Without candidates the result is empty.
    """
    folder = run_dir(docs.sparkSession, "collocations")
    texts = docs.select("lang", "text")
    text_size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(32, max(LEAST_RANGE_BITS, (text_size // RANGE_BYTES).bit_length()))
    marks = frequent_hashes(texts, (1, 2), least, None, range_bits)
    for size in range(3, longest + 1):
        marks = frequent_hashes(texts, (size,), least, marks, range_bits)
    counts = materialize(phrase_counts(texts, longest, marks).where((F.col("a") >= least) | (F.col("size") == 0)), f"{folder}/counts")

    count_of = counts.where("size > 0").select("lang", "phrase", "a")
    candidates = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "k", part_of("words", 1, F.col("k")).alias("leading"),
                    part_of("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("trailing")))
    cuts = merged(cuts, count_of.select("lang", F.col("phrase").alias("leading"), F.col("a").alias("l")), "leading")
    cuts = merged(cuts, count_of.select("lang", F.col("phrase").alias("trailing"), F.col("a").alias("r")), "trailing")
    a, left, right = (F.col(name).cast("decimal(19,0)") for name in "alr")
    cuts = cuts.withColumns({"above": 1_000_000 * (a * a).cast("decimal(31,0)"), "below": left * right})
    best = (cuts.withColumn("score", F.expr("above div below"))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    # An extension by several words is never more frequent than the one by a single word that it holds.
    longer = candidates.where("size > 2")
    extended = (longer.select("lang", part_of("words", 1, F.col("size") - 1).alias("phrase"), "a")
                .union(longer.select("lang", part_of("words", 2, F.col("size") - 1), "a"))
                .groupBy("lang", "phrase").agg(F.max("a").alias("extended")))
    kept = merged(best, extended, "phrase", "left").where(F.col("extended").isNull() | (100 * F.col("extended") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                                              "cut.score")
