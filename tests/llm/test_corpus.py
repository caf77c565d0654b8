"""Operators that compare rows, against brute force.  All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanframe.llm import nearest, repeated_passages, toxicity
from cleanframe.llm.near_duplicates import drop_near_duplicates, near_duplicates

DOCS = "doc_id long, text string, key long, n int"


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def family(base, copies, edits, seed):
    rng = random.Random(seed)
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = f"e{rng.randrange(10 ** 6)}"
        yield " ".join(text)


@pytest.fixture(scope="module")
def texts():
    found = [t for s in range(12) for t in family(words(120, s), 8, 6, s)]
    found += [" ".join(words(90, 100 + i) + words(40, 7)) for i in range(30)]
    return found + ["", None, "one two", "One  two", "one two three", "É a", "é a"]


def components(rows):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return [(doc, len(s), rows[root(i)][0]) for i, ((doc, _), s) in enumerate(zip(rows, sets))]


def test_near_duplicates_match_brute_force(spark, texts):
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], DOCS)
    want = components(rows)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == want
    kept = drop_near_duplicates(docs.unionByName(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in want})
    assert kept.columns == docs.columns


def test_near_duplicates_of_nothing(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicates(docs).count() == 0


def test_shared_passage_stays_once(spark):
    passage = ("The river rose in spring, and the mill stood still. Nobody came to look at it. "
               "In May the wheel turned again, slowly at first, then as it always had.")
    own = ["Monday was cold.", "A dog ran by and barked at the cart.", "Rain fell."]
    rows = [(i, f"{t} {passage} {t}") for i, t in enumerate(own)] + [
        (9, "Nothing shared here, at all. Really."), (10, None), (11, "")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS)
    found = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    assert [passage in found[i].text for i in range(3)] == [True, False, False]
    assert found[1].text == f"{own[1]} {own[1]}"
    for i, text in rows[3:]:
        assert found[i].text == text and found[i].n_removed == 0
    assert repeated_passages.remove_repeated(docs.limit(0)).count() == 0


def test_every_passage_of_fifty_words_holds_a_shared_run():
    rng = random.Random(2)

    def text(n, marks):
        return [w + (rng.choice(",.") if rng.random() < marks else "") for w in words(n, rng.random())]

    for marks in (0, 0.02, 0.1, 0.3, 1):
        for _ in range(100):
            passage = text(50, marks)
            a, b = (" ".join(text(40, marks) + passage + text(40, marks)) for _ in range(2))
            assert set(repeated_passages.run_hashes(a)) & set(repeated_passages.run_hashes(b))
    wide = "".join(chr(0x4e00 + rng.randrange(3000)) for _ in range(60))
    a, b = (repeated_passages.run_hashes(f"{x}。{wide}。{x}") for x in ("春天", "河水上涨"))
    assert set(a) & set(b)
    assert len(repeated_passages.run_hashes("")) == 0


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(3000, 24)) + 4 * rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)])
    vectors = vectors.astype(np.float32)
    vectors[500:540] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24), (9300, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    assert found.groupby("query_id").size().to_dict() == dict.fromkeys(range(0, 3000, 100), 10)
    exact, hits = vectors.astype(np.float64), 0
    for query, part in found.groupby("query_id"):
        away = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        away[query] = np.inf
        best = np.lexsort((np.arange(len(away)), away))[:10]
        hits += len(set(best) & set(part.vec_id))
        assert np.allclose(part.score, away[part.vec_id])
    assert hits >= 0.9 * 10 * 30
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(500, 510))
    assert nearest.nearest(table.limit(0), table).count() == 0


def test_every_query_gets_ten_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_SIZE", 20)       # many lists, most of them not probed
    vectors = np.random.default_rng(6).normal(size=(1000, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>")
    found = nearest.nearest(table, table.where("vec_id % 5 = 0")).toPandas()
    assert found.groupby("query_id").size().to_dict() == dict.fromkeys(range(0, 1000, 5), 10)


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # Made up for the test: each text is a word of its own, so only texts learned from can be told.
    rng = random.Random(9)
    rows = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)), i % 2) for i in range(24000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = toxicity.train(docs.drop("toxic"), docs.drop("text"))
    net.thresholds[:] = 0                    # none can be found for words never seen
    learned = docs.where(F.crc32(F.col("doc_id").cast("string")) % toxicity.HELD_OUT != 0)
    scored = learned.select("toxic", toxicity.toxicity("text", net).alias("score"))
    assert scored.agg(F.corr("score", "toxic")).first()[0] > 0.75


def test_toxicity_of_unseen_forms(spark):
    rng = random.Random(8)
    rows, marks = [], []
    for i in range(1500):
        text = words(rng.randint(5, 60), i)
        if i % 4 == 0:
            text.insert(rng.randrange(len(text)), f"vexo{rng.randrange(10 ** 6)}")
        rows.append((i, " ".join(text)))
        marks.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame(marks + [(7000, None)], "doc_id long, toxic int")
    net = toxicity.train(docs, labels)
    scored = docs.select("doc_id", toxicity.toxicity("text", net).alias("score"))
    held = (scored.join(labels, "doc_id")
            .where(F.crc32(F.col("doc_id").cast("string")) % toxicity.HELD_OUT == 0).collect())
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in held)
    assert right >= 0.95 * len(held)
    assert scored.where("score between 0 and 1").count() == docs.count()
    assert toxicity.train(docs, labels.limit(0)).thresholds.min() > 0
