"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, units after numbers, and names become placeholders. Every
window of template words is hashed and joined with the windows of the benchmark. As names are known by their
capitals, texts are also searched in a second form that keeps names as words and ignores case. For items whose
windows are covered well enough, the words behind the placeholders are compared: one value of the question must
always stand for one value in the document. Items too short for that are searched word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwindow.work import materialize, run_dir

WINDOW = 5
#: Fewest words of a window that are no placeholders; windows of placeholders alone say nothing.
MIN_LITERALS = 3
#: Items without such a window are found by their first words, up to ``WINDOW`` of them. Shorter items stand in any text.
FEWEST_WORDS = 3
#: Placeholders: private characters, which no word of a text can hold.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
#: Stands for the marks inside a number and the spaces inside a name of several words, which are one word each.
JOINT = "\ue003"
GAP = r"[^\p{L}\p{M}\p{N}\ue000-\ue003]+"
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr hrs ms v w kw mb gb tb hz mph kmh percent "
         "meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches yard yards "
         "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
         "second seconds minute minutes hour hours day days week weeks month months year years "
         "dollar dollars euro euros cent cents degree degrees").split()


PART = rf"[\p{{L}}\p{{M}}\p{{N}}{JOINT}]"
#: A capitalised word after another word is a name; at the start of a sentence or line, or all in capitals, it is not.
NAMES = rf"\p{{Lu}}(?=\p{{Ll}})(?<=[\p{{L}}\p{{N}},;] \p{{Lu}}){PART}*"
NUMBERS = rf"\p{{N}}(?<!{PART}\p{{N}}){PART}*"
MEASURES = rf"({NUMBER}[^\p{{L}}\p{{N}}]{{0,3}})(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{M}}\p{{N}}])"
MARKS = r"[.,](?=\p{N})(?<=\p{N}[.,])"
#: A name with the space before another capitalised word.
NAME_BEFORE_NAME = r"(\p{Lu}(?<=[\p{L}\p{N},;] \p{Lu})\p{Ll}[\p{L}\p{M}\p{N}]*+) (?=\p{Lu}\p{Ll})"
#: What stands between words that are compared as they are written; signs such as ``*`` and ``/`` are words.
BREAKS = r"[\s.,;:!?\"'()\[\]]+"
#: Whether names are placeholders, for each form in which texts are searched.
FORMS = (True, False)


def whole_numbers(text: Column) -> Column:
    """The text with each number as one word; the functions below take such texts."""
    return F.regexp_replace(text, MARKS, JOINT)


def whole_names(text: Column, names: bool) -> Column:
    """The text with each name as one word, if ``names`` are placeholders."""
    return F.regexp_replace(text, NAME_BEFORE_NAME, f"$1{JOINT}") if names else text


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def words_of(text: Column, names: bool) -> Column:
    """The words of a text: runs of letters and digits, whole numbers and, with ``names``, whole names."""
    return split_words(whole_names(text, names))


def template_of(text: Column, names: bool) -> Column:
    """As many words as ``words_of``, in lower case, with numbers, the units after them and ``names`` as placeholders."""
    text = whole_names(text, names)
    named = F.regexp_replace(F.regexp_replace(text, NAMES, NAME) if names else text, NUMBERS, NUMBER)
    return split_words(F.regexp_replace(F.lower(named), MEASURES, f"$1{UNIT}"))


def in_forms(texts: DataFrame, key: str) -> DataFrame:
    """``key, names, reduced``: the template of each text in every form."""
    forms = [F.struct(F.lit(names).alias("names"), template_of(F.col("text"), names).alias("reduced")) for names in FORMS]
    return texts.select(key, whole_numbers(F.col("text")).alias("text")).select(key, F.inline(F.array(*forms)))


def windows(texts: DataFrame, key: str) -> DataFrame:
    """``key, names, at, window, reduced``: position and hash of every window of five of each text's ``reduced`` words.

    A window is hashed from two pairs of pairs and the fifth word, so each word is hashed four times, not five
    times per window. Each step is a column of its own, which Spark computes once.
    """
    def hashed(left: str, right: str, by: int) -> Column:
        return F.zip_with(left, F.slice(right, by + 1, 1 << 30), lambda a, b: F.xxhash64(a, b))

    return (texts.select(key, "names", "reduced", F.transform("reduced", lambda w: F.xxhash64(w)).alias("ones"))
            .select(key, "names", "reduced", "ones", hashed("ones", "ones", 1).alias("pairs"))
            .select(key, "names", "reduced", "ones", hashed("pairs", "pairs", 2).alias("fours"))
            .select(key, "names", "reduced", F.size("ones").alias("size"), hashed("fours", "ones", 4).alias("fives"))
            .select(key, "names", "reduced", F.posexplode(F.slice("fives", 1, F.greatest(F.col("size") - (WINDOW - 1), F.lit(0))))
                    .alias("at", "window")))


def placeholder(word: Column) -> Column:
    return word.isin(NUMBER, UNIT, NAME)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``item_id, names, item_at, window, n_windows`` for the windows of each item that have enough literal words."""
    literals = F.size(F.filter(F.slice("reduced", F.col("at") + 1, WINDOW), lambda w: ~placeholder(w)))
    useful = (windows(items, "item_id").where(literals >= MIN_LITERALS)
              .select("item_id", "names", F.col("at").alias("item_at"), "window").distinct())
    return useful.join(useful.groupBy("item_id", "names").agg(F.countDistinct("item_at").alias("n_windows")), ["item_id", "names"])


def slots_of(words: Column, reduced: Column) -> Column:
    """Position and value of every placeholder of an item."""
    slots = F.transform(reduced, lambda w, at: F.when(placeholder(w), F.struct(at.alias("at"), F.lower(F.get(words, at)).alias("value"))))
    return F.filter(slots, lambda s: s.isNotNull())


def coverage(covered: Column) -> Column:
    """How many windows of an item are covered by any of its alignments."""
    return F.size(F.array_distinct(F.flatten(F.collect_list(covered))))


def written_words(text: Column) -> Column:
    """The words of a text in lower case, otherwise as they are written."""
    return F.array_remove(F.split(F.lower(text), BREAKS), "")


def short_items_found(texts: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """``doc_id, item_id`` where all words of an item follow each other in a text (``doc_id, text``)."""
    wanted = (items.select("item_id", written_words(F.col("text")).alias("words")).where(F.size("words") >= FEWEST_WORDS)
              .select("item_id", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("phrase"),
                      F.xxhash64(F.slice("words", 1, WINDOW)).alias("opening")).distinct())

    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, size)))

    openings = (texts.select("doc_id", written_words(F.col("text")).alias("words"))
                .select("doc_id", F.explode(F.array_distinct(F.concat(*map(runs, range(FEWEST_WORDS, WINDOW + 1))))).alias("opening")))
    likely = materialize(openings.join(wanted, "opening").select("doc_id", "item_id", "phrase").distinct(), f"{folder}/short")
    phrases = F.concat(F.lit(" "), F.array_join(written_words(F.col("text")), " "), F.lit(" "))
    return texts.join(likely, "doc_id").where(F.contains(phrases, "phrase")).select("doc_id", "item_id").distinct()


def leaked_items(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document and benchmark item it contains: ``doc_id, item_id, n_windows, n_covered, n_changed``.

    An item counts as contained when at least ``percent`` of its template windows occur in the document,
    each aligned copy standing for the same question: a value of the item always maps to one value of the
    document. The counts are those of the form that is covered best. ``n_changed`` is the largest number of placeholders with another value, 0 for verbatim copies.
    Whole texts are searched. Items with fewer than five words, or without enough literal words, count as one
    window and must occur word for word; with fewer than three words they match nothing. Neither do null and
    empty texts, nor rows with null ids. Repeated documents give one row.
    """
    folder = run_dir(docs.sparkSession, "decontaminate")
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    reduced = in_forms(items, "item_id")
    wanted = materialize(benchmark_windows(reduced), f"{folder}/benchmark")
    question = whole_numbers(F.col("text"))
    slots = reduce(DataFrame.union, [
        items.select("item_id", F.lit(names).alias("names"), slots_of(words_of(question, names), template_of(question, names)).alias("slots"))
        for names in FORMS]).dropDuplicates(["item_id", "names"])

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    found = windows(in_forms(texts, "doc_id"), "doc_id").select("doc_id", "names", "at", "window")
    match = ["doc_id", "item_id", "names", "n_windows"]
    aligned = materialize(
        found.join(wanted, ["window", "names"]).groupBy(*match, (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("covered")), f"{folder}/aligned")
    enough = F.col("n_covered") * 100 >= F.col("n_windows") * percent
    likely = aligned.groupBy(*match).agg(coverage(F.col("covered")).alias("n_covered")).where(enough)
    likely = materialize(aligned.join(likely.select(match[:3]), match[:3]).join(slots, ["item_id", "names"]), f"{folder}/likely")

    inside = F.filter("slots", lambda s: F.exists("covered", lambda at: (s["at"] >= at) & (s["at"] < at + WINDOW)))
    pairs = F.transform(inside, lambda s: F.struct(
        s["value"].alias("item"), F.lower(F.get("words", (s["at"] + F.col("shift")).cast("int"))).alias("doc")))
    words = F.when(F.col("names"), words_of(question, True)).otherwise(words_of(question, False))
    compared = (texts.join(likely, "doc_id").withColumn("words", words).withColumn("pairs", pairs)
                .where(F.size(F.array_distinct("pairs")) == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"]))))
                .withColumn("changed", F.size(F.filter("pairs", lambda p: p["item"] != p["doc"]))))
    counts = (compared.groupBy(*match)
              .agg(coverage(F.col("covered")).alias("n_covered"), F.max("changed").alias("n_changed")).where(enough))
    best = F.min(F.struct((-F.col("n_covered") / F.col("n_windows")).alias("open"), "n_changed", "n_windows", "n_covered"))
    found = (counts.groupBy("doc_id", "item_id").agg(best.alias("best"))
             .select("doc_id", "item_id", "best.n_windows", "best.n_covered", "best.n_changed"))
    short = materialize(items.join(wanted, "item_id", "left_anti"), f"{folder}/short-items")
    if short.isEmpty():
        return found
    return found.union(short_items_found(texts, short, folder).select("*", F.lit(1), F.lit(1), F.lit(0)))
