"""The stages of the corpus pipeline on small documents made up for the tests: odd rows, repeated and missing ids."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from tickwindow.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copy int, copies long, row string, word string, `a.b` int"


def story(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(words))


def rows_of(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, 0, 7, 8, "r", "w", 9) for i, text, source in rows], DOCS).repartition(3)


def ids(docs):
    assert docs.columns == [field.split()[0].strip("`") for field in DOCS.split(", ")]
    return Counter(row["doc_id"] for row in docs.collect())


@pytest.fixture()
def tables(spark, scratch):
    question = "Every morning a baker sells 12 loaves to each of 3 shops and keeps 5 loaves. How many loaves does the baker need for a week?"
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, question


def test_rejected_texts_go(spark, tables):
    rows = [(i, story(i) if i % 2 else story(i).upper().replace(" ", "!! "), "s") for i in range(120)]
    kept = ids(pipeline.keep_good_texts(spark, rows_of(spark, rows + [(101, story(101), "s")]), tables[0]))
    assert all(kept[i] == (0 if i % 2 == 0 else 2 if i == 101 else 1) for i in range(100, 120))


def test_one_document_of_each_group_and_one_row_of_each_id_stays(spark, tables):
    near = story(1).rsplit(" ", 2)[0] + " other end"
    rows = [(1, story(1), "s"), (2, near, "s"), (3, story(3), "s"), (3, story(3), "s"), (4, near, "s"), (4, near, "s"),
            (None, story(1), "s"), (None, None, None), (5, None, "s"), (6, "", "s")]
    assert ids(pipeline.keep_one_of_each_group(spark, rows_of(spark, rows), tables[0])) == {1: 1, 3: 1, None: 2, 5: 1, 6: 1}


def test_documents_with_benchmark_items_go(spark, tables):
    rows = [(1, f"{story(1)}. {tables[1]} {story(2)}", "s"), (2, story(2), "s"), (2, story(3), None), (None, None, "s")]
    assert ids(pipeline.leave_out_benchmark(spark, rows_of(spark, rows), tables[0])) == {2: 2, None: 1}


def test_mix_comes_close_to_its_targets(spark, tables):
    sources = ["a", "b", "c", None]
    rows = [(i, story(i, 5 + i % 40), sources[i % 4]) for i in range(3000)] + [(7, story(7), "a")] * 2 + [(None, story(1), "b")]
    docs = rows_of(spark, rows)
    mixed = pipeline.mix_sources(spark, docs, tables[0]).cache()
    size, taken = Counter(), Counter()
    for counts, table in ((size, docs), (taken, mixed)):
        counts.update({row["source"]: row["size"] for row in mixing.measured(table).groupBy("source").agg(F.sum("size").alias("size")).collect()})
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    for source, weight in weights.items():
        assert taken[source] == pytest.approx(sum(size.values()) * weight / 9, rel=0.02)
    copies = ids(mixed)
    assert max(copies[i] for i in range(3000) if i != 7) <= 2 and copies[7] % 3 == 0
    assert sorted(map(str, mixed.collect())) == sorted(map(str, pipeline.mix_sources(spark, docs, tables[0]).collect()))


def test_tokens_are_written_for_every_row(spark, tables):
    rows = [(1, "two words", "s"), (1, "two words", "s"), (2, None, "s"), (None, "x", None)]
    index = pipeline.write_tokens(spark, rows_of(spark, rows), tables[0]).collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    assert Counter((row["doc_id"], row["n_tokens"]) for row in index) == Counter(
        (i, len(encode(text or "", add_special_tokens=False).ids) + 1) for i, text, _ in rows)


def test_stages_take_an_empty_table(spark, tables):
    docs = rows_of(spark, [(1, "x", "s")]).limit(0)
    assert all(stage(spark, docs, tables[0]).isEmpty() for _, stage in pipeline.STAGES)
