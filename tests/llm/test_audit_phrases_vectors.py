"""The filter audit, phrase collocations and similar embeddings against plain versions, odd rows included."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickwindow.llm import collocations, embedding_dedup, filter_audit

DOCS = "doc_id long, text string, lang string, fails string, n long"  # with extra, clashing columns


def components(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def vector_rows():
    rng = np.random.default_rng(3)
    rows = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [float("inf")] * 16, [2.0] * 15, [1e-200] * 16]
    for group in range(40):
        centre = rng.normal(size=16)
        rows += [(centre + rng.normal(size=16) * 0.22 * (i > 2)).tolist() for i in range(12)]  # the first three are copies
    return rows + [rows[-1]] * 30


@pytest.mark.parametrize("block", [8, 4096])
def test_similar_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rows = vector_rows()
    usable = [bool(row) and None not in row and bool(np.isfinite(row).all()) and any(row) for row in rows]
    links = []
    for a, b in itertools.combinations([i for i, ok in enumerate(usable) if ok], 2):
        if len(rows[a]) == len(rows[b]):
            left, right = (np.array(rows[i]) / np.linalg.norm(np.array(rows[i]) / np.abs(rows[i]).max()) / np.abs(rows[i]).max() for i in (a, b))
            if left @ right >= 0.95:
                links.append((a, b))
    degree, root = Counter(i for link in links for i in link), components(len(rows), links)
    table = spark.createDataFrame(list(enumerate(rows)) + [(None, rows[-1])], "vec_id long, embedding array<double>").repartition(3)
    found = {r["vec_id"]: r for r in embedding_dedup.similar_vectors(table).collect()}
    assert (found[None]["n_links"], found[None]["component_id"], found[None]["kept"]) == (0, None, True)
    assert len(found) == len(rows) + 1
    assert {i: (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) for i in range(len(rows))} == {
        i: (degree[i], root[i], root[i] == i) for i in range(len(rows))}


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        kept = []
        for p in frequent:
            if any(100 * f[q] >= 50 * f[p] for q in frequent if len(q) > len(p) and p in (q[:-1], q[1:])):
                continue
            score, _, left, right = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def test_collocations_match_plain_counts(spark):
    rng = random.Random(5)
    words = ["new", "York", "city", "É", "the", "of", "x\x01", "-", "a", "b"]
    rows = [(None, "en"), ("", None), (" \t\n", "en"), ("one", ""), ("word " * 30_000, "en"), ("no" * 40_000, "en")]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "? "]) for _ in range(rng.randint(0, 40)))
        rows.append((text.replace("new York", "new York city") if rng.random() < 0.8 else text, rng.choice(["en", "fr", None])))
    table = spark.createDataFrame([(i, text, lang, "", 1) for i, (text, lang) in enumerate(rows)], DOCS).repartition(3)
    for top in (7, 2000):
        assert sorted(map(tuple, collocations.collocations(table, top=top).collect())) == plain_collocations(rows, 10, top)


def plain_audit(rows, labels):
    first, failed = {}, []
    for i, text, lang in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = {letter for letter, wrong in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text), "E": first[text] < i}.items() if wrong}
        failed.append((lang or "", fails, *labels.get(i, (0, 0))))
    out = set()
    for part in {lang for lang, *_ in failed}:
        mine = [row for row in failed if row[0] == part]
        removed = Counter()
        for order in itertools.permutations("ABCDE"):
            for step, letter in enumerate(order):
                removed[letter] += sum(letter in fails and not fails & set(order[:step]) for _, fails, _, _ in mine)
        for order in itertools.permutations("ABCDE"):
            for step, letter in enumerate(order):
                here = [row for row in mine if letter in row[1] and not row[1] & set(order[:step])]
                out.add((part, "".join(order), step + 1, sum(not row[1] & set(order[:step + 1]) for row in mine), len(here),
                         sum(letter in row[1] for row in mine) - len(here), sum(row[1] == {letter} for row in mine),
                         sum(row[2] for row in here), sum(row[3] for row in here), removed[letter]))
    return out


@pytest.mark.parametrize("files_at_once", [1, 100])
def test_filter_audit_matches_a_plain_count_in_any_order_of_arrival(spark, scratch, files_at_once):
    rng = random.Random(2)
    texts = [None, "", "A#", "word " * 30_000, "no" * 40_000]
    for _ in range(12):
        texts.append(" ".join(rng.choice(["Aa", "b", "%", "LOUD", *(f"w{i}" for i in range(rng.choice([5, 500])))]) for _ in range(rng.randint(80, 300))))
    ids = rng.sample(range(10**6, 2 * 10**6), 300)
    rows = [(i, rng.choice(texts[:9] if n % 2 else texts), rng.choice(["en", "de", None, ""])) for n, i in enumerate(ids)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in ids[::2]}
    for at in range(0, 300, 60):  # smaller ids of a text arrive after larger ones
        spark.createDataFrame([(*row, "", 1) for row in rows[at:at + 60]], DOCS).repartition(1).write.mode("append").parquet(f"{scratch}/docs")
    stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", files_at_once).parquet(f"{scratch}/docs")
    table = spark.createDataFrame([(i, *label) for i, label in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(stream, table, rows=300).collect()
    assert len(found) == 3 * 600 and set(map(tuple, found)) == plain_audit(rows, labels)


def test_empty_tables_give_empty_results(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/none")
    docs, labels = spark.read.parquet(f"{scratch}/none"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert collocations.collocations(docs).isEmpty()
    assert filter_audit.audit(spark.readStream.schema(DOCS).parquet(f"{scratch}/none"), labels).isEmpty()
    assert embedding_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
