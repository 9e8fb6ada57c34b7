"""Every corpus operator on small rows made up for the tests, odd rows included."""

import io
import os
import random
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickwindow.llm import (decontaminate, exact_dedup, language_id, line_dedup, mixing, near_dedup, quality, token_records,
                            toxicity, warc_zip)
from tickwindow.llm.words import EXACT, hash_words, text_bytes
from tickwindow.work import run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string"  # with an extra, clashing column
ODD = [None, "", " \n\t ", "x", "word " * 30_000, "same  text here", "same text\nhere", "no" * 40_000]


def documents(spark, texts, **columns):
    rows = [(i, text, columns.get("lang", "en"), f"s{i % 4}", 0, "n") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def sentence(rng, words=60, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(words))


def test_equal_words_have_equal_hashes_wherever_they_stand():
    texts = ["ab cd", None, "", "x" * 600_000 + " cd ab", "\tcd\n"]
    hashes, firsts = hash_words(*text_bytes(pa.array(texts)), EXACT)
    assert np.diff(firsts).tolist() == [2, 0, 0, 3, 1]
    assert hashes[0] == hashes[4] and hashes[1] == hashes[3] == hashes[5] and len(set(hashes.tolist())) == 3


def test_exact_duplicates(spark):
    texts = ODD + ["hot text"] * 40
    rows = {row["doc_id"]: row for row in exact_dedup.exact_duplicates(documents(spark, texts), counters=5).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if exact_key(other) == exact_key(text)]
        assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) == (same[0], len(same), i == same[0])


def exact_key(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        words = sentence(rng).split()
        for edits in range(6):
            copy = list(words)
            for _ in range(edits * 2):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, left in enumerate(sets):
            for j, right in enumerate(sets[:i]):
                if left and 100 * len(left & right) >= 80 * len(left | right):
                    root[i] = root[j] = min(root[i], root[j])
    rows = near_dedup.near_duplicates(documents(spark, texts), width=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_similar_pairs_are_found_among_texts_that_share_a_passage(spark):
    passage = " ".join(f"common{i}" for i in range(85))
    texts = [f"{passage} " + " ".join(f"own{i}-{j}" for j in range(15)) for i in range(2000)]
    for i in range(0, 200, 2):  # 89 of 111 words in common, instead of 85 of 115
        texts[i + 1] = f"{texts[i + 1].rsplit(' ', 4)[0]} " + " ".join(texts[i].split()[-4:])
    rows = near_dedup.near_duplicates(documents(spark, texts), width=1).where("not kept").collect()
    assert {(r["doc_id"], r["component_id"]) for r in rows} == {(i + 1, i) for i in range(0, 200, 2)}


def test_all_texts_that_share_a_rare_shingle_with_many_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 12_000)  # several blocks
    rng = random.Random(2)
    sets = [{f"w{j}" for j in range(100)} - {f"w{j}" for j in rng.sample(range(100), 12)} for _ in range(80)]
    want = {(i, j) for j in range(80) for i in range(j) if i % 7 != j % 7 and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    assert 100 < len(want) < 2000
    members = spark.createDataFrame([(1, i, i % 7, 88, True) for i in range(80)], "shingle long, node long, root long, size long, first boolean")
    texts = spark.createDataFrame([(i, " ".join(sorted(words))) for i, words in enumerate(sets)], "node long, text string")
    pairs, crowded = near_dedup.pairs_between(members, "shingle", 80, f"{run_dir(spark, 'crowd')}/members")
    assert pairs.isEmpty()
    links = near_dedup.links_in_crowds(crowded, texts, "shingle", 1, 80).collect()
    assert {(r["a"], r["b"]) for r in links} == want and len(links) == len(want)


def test_only_texts_like_one_of_another_group_are_sent_on(spark):
    texts = [" ".join(["shared", *(f"own{i}-{j}" for j in range(60))]) for i in range(40)]
    texts[7], texts[9] = f"{texts[3]} more", f"{texts[5]} more"
    sketches = near_dedup.sketches(documents(spark, texts), 1).selectExpr("doc_id AS node", "n_shingles AS size", "bits")
    roots = [5 if i == 9 else i for i in range(40)]  # 5 and 9 are linked already
    members = spark.createDataFrame([(1, i, roots[i], 40 * 561) for i in range(40)], "shingle long, node long, root long, cost long")
    alike = near_dedup.alike_in_crowds(members, sketches, "shingle", f"{run_dir(spark, 'crowd')}/alike").collect()
    assert {(r["node"], r["root"]) for r in alike} == {(3, 3), (7, 7)}


def test_texts_that_share_many_rare_shingles_are_sent_once(spark):
    def joined(crowds, size):
        rows = [(key, node, node, size, len(nodes) * (size + near_dedup.TEXT_COST)) for key, nodes in crowds.items() for node in nodes]
        crowds = spark.createDataFrame(rows, "shingle long, node long, root long, size long, cost long")
        return sorted((r["shingle"], r["node"], r["cost"]) for r in near_dedup.joined_crowds(crowds, "shingle", run_dir(spark, "joined")).collect())

    assert joined({1: [1, 2, 3], 2: [1, 2, 3], 3: [2, 3, 4], 9: [7, 8]}, 500) == [(1, i, 4000) for i in (1, 2, 3, 4)] + [(9, 7, 2000), (9, 8, 2000)]
    chain = {key: [key, key + 1] for key in range(1, 9)}  # long texts, of which each crowd fills two blocks
    assert joined(chain, 1 << 20) == [(key, node, 2 * ((1 << 20) + 500)) for key, nodes in chain.items() for node in nodes]


def test_archives_round_trip_by_ranges(spark):
    long = "<p>" + "é" * 900
    pages = spark.createDataFrame([(1, "u1", long), (2, None, long), (3, "u3", "short"), (4, "u4", "short"), (5, "u5", None)],
                                  "page_id long, url string, html string")
    rows = {r["record_id"]: r for r in warc_zip.archived_pages(pages).collect()}
    assert rows["1"]["refers_to"] == "2" and rows["1"]["payload"] is None and rows["1"]["payload_bytes"] == 1803
    assert rows["2"]["payload"].decode() == long and rows["2"]["record_type"] == "response"
    assert {rows[i]["record_type"] for i in "345"} == {"response"} and rows["5"]["payload_bytes"] == 0


def test_damaged_payloads_are_refused():
    record = warc_zip.warc_record("1", "u", b"body", 4, "02083f4579e08a612425c0c1a17ee47add783b94", None)
    assert warc_zip.parsed_record(record)[-1] == b"body"
    with pytest.raises(ValueError):
        warc_zip.parsed_record(record.replace(b"body", b"bodx"))


def test_zip64_directory_is_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("first", b"a" * 50)
        package.writestr("second", b"b" * 60)
    assert b"PK\x06\x06" in out.getvalue()
    members = warc_zip.central_directory(pa.BufferReader(out.getvalue()))
    at, size = members["second"]
    assert out.getvalue()[at:at + size] == b"b" * 60


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    texts = [sentence(rng) if i % 2 else sentence(rng).upper().replace(" ", "!! ") for i in range(400)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5000, 1), (1, None)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == i % 2 for i in range(300, 400)) >= 98


def test_language_on_held_out_texts(spark):
    rng = random.Random(3)
    make = {"aa": "abcdefgh", "bb": "efghijkl"}
    train = spark.createDataFrame([(sentence(rng, letters=make[lang]), lang) for lang in make for _ in range(40)] + [("zz", None), (None, "aa")],
                                  "text string, lang string")
    texts = [sentence(rng, 10, make["bb" if i % 2 else "aa"]) for i in range(40)] + ["qwxyz vw qzx " * 30, "123 !", *ODD[:3]]
    rows = {r["doc_id"]: r for r in language_id.identify(documents(spark, texts), language_id.train(train)).collect()}
    assert all(rows[i]["lang"] == ("bb" if i % 2 else "aa") and not rows[i]["rejected"] for i in range(40))
    assert rows[40]["rejected"] and {rows[i]["lang"] for i in range(41, 45)} == {"und"}


def test_changed_questions_are_found(spark):
    item = "Yesterday Anna bought 12 apples and walked 3 km before Anna gave 12 apples to her old friend at home"
    changed = item.replace("Anna", "Maria").replace("12", "40").replace("3 km", "9 miles")
    texts = [f"First. {item}", f"well. {changed}", changed.replace("before Maria", "before Peter"), "nothing of that sort", *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    rows = {(r["doc_id"], r["item_id"]): r["n_changed"] for r in decontaminate.leaked_items(documents(spark, texts), benchmark).collect()}
    assert rows == {(0, 7): 0, (1, 7): 6}


def test_questions_are_found_in_any_case_and_with_longer_values(spark):
    item = ("Each morning Anna sells 3 baskets of pears to Peter and 2 boxes of plums to Clara. In the evening Anna counts "
            "the 12 coins that Peter paid and gives Clara 4 of them back. How many coins does Anna keep for the next day?")
    longer = item.replace("3 b", "3.5 b").replace("2 boxes", "1,200 boxes")
    texts = [item.lower(), item.upper(), longer, longer.lower(), item.replace("Anna", "Mary Ann Smith"), "Anna sells 3 pears"]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    rows = {r["doc_id"]: r["n_changed"] for r in decontaminate.leaked_items(documents(spark, texts), benchmark).collect()}
    assert rows == {0: 0, 1: 0, 2: 2, 3: 2, 4: 3}


def test_items_too_short_for_windows_are_found_word_for_word(spark):
    items = ["What is 12 * 7?", "Simplify 3/4 + 5/6 - 1/2", "too short", "1 2 3 4 5 6 7 8"]
    texts = [f"Quiz: {items[0].lower()} Answer it.", "What is 12 / 7?", "what is 12 * 75", f"{items[1]}.", "too short", *ODD,
             "0 1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 9"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.leaked_items(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): r["n_changed"] for r in found} == {(0, 0): 0, (3, 1): 0, (len(texts) - 2, 3): 0}


def test_token_records_round_trip(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    texts = [*ODD, "two  spaces, a \n \nb", "it's 'quoted' 12ab  x", "a <|endoftext|> b", "中文 text \U0001f600"]
    index, records = token_records.token_records(documents(spark, texts), vocabulary, 2)
    rows = sorted(token_records.with_starts(records, index).collect(), key=lambda row: row["doc_id"])
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["start"] == start
        start += len(ids)
    with pytest.raises(ValueError):
        token_records.unframed(token_records.record(b"data")[:-1] + b"?")


def test_boilerplate_lines_go(spark):
    texts = [f"own line {i}\n Shared line \n\nrest {i}" for i in range(8)] + ["Shared line", None, ""]
    rows = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(documents(spark, texts), min_sites=3).collect()}
    assert rows[0]["text"] == "own line 0\n\nrest 0" and (rows[0]["n_lines"], rows[0]["n_removed"]) == (4, 1)
    assert rows[8]["text"] == "" and rows[9]["text"] is None and rows[10]["text"] == "" and rows[0]["node"] == "n"


def test_boilerplate_removal_keeps_columns_of_any_name(spark):
    docs = documents(spark, [f"menu\npage {i}" for i in range(4)]).selectExpr(
        "*", "1 AS text_key", "2 AS gone", "3 AS n_lines", "4 AS `row`", "5 AS lines", "6 AS `a.b`")
    rows = line_dedup.remove_boilerplate(docs, min_sites=3)
    assert sorted(rows.columns) == sorted([*docs.columns, "n_removed"])
    assert {tuple(r[c] for c in ("text", "text_key", "gone", "n_lines", "row", "lines", "a.b")) for r in rows.collect()} == {
        (f"page {i}", 1, 2, 2, 4, 5, 6) for i in range(4)}


def test_copied_texts_keep_their_lines(spark):
    texts = ["a story\nin two lines"] * 6 + ["a story \n\nin two lines\n"] * 2 + [f"menu\npage {i}" for i in range(4)]
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(documents(spark, texts), min_sites=3).collect()}
    assert rows == dict(enumerate(texts[:8] + [f"page {i}" for i in range(4)]))


def test_toxicity_folds_disguises_and_spares_exceptions(spark):
    texts = ["you 1D10T", "what a mоrоn", "the clown fish swims", "a fine day", *ODD]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(documents(spark, texts), toxicity.Lexicon()).collect()}
    assert scores[0] > 0.5 and scores[1] > 0.5 and all(scores[i] == 0 for i in range(2, len(texts)))


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    sized = spark.createDataFrame([(i, None if i % 3 == 2 else f"s{i % 3}", rng.randint(0, 500)) for i in range(3000)],
                                  "doc_id long, source string, size long")
    weights = spark.createDataFrame([("s0", 5), ("s1", 1), (None, 1)], "source string, weight int")
    rows = mixing.mix_sources(sized, weights, share=1.2, max_epochs=2.0, seed=3).toPandas()
    groups = rows.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert len(rows) == 3000 and (rows["taken"] <= 2 * rows["size"]).all()
    assert groups["target"].sum() == pytest.approx(1.2 * rows["size"].sum()) and groups.loc["s0", "target"] == 2 * groups.loc["s0", "size"]
    assert ((groups["taken"] - groups["target"]).abs() <= 0.01 * groups["target"]).all()


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, label int")
    results = [exact_dedup.exact_duplicates(docs), near_dedup.near_duplicates(docs), line_dedup.remove_boilerplate(docs),
               quality.score(docs, quality.train(docs, labels)), toxicity.score(docs, toxicity.learn(docs, labels)),
               language_id.identify(docs, language_id.train(docs)),
               decontaminate.leaked_items(docs, spark.createDataFrame([], "item_id long, text string"))]
    assert [result.count() for result in results] == [0] * len(results)
