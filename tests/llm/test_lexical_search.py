"""Ranked search against a plain scorer.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from cleanframe.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, top=20):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for key, c in counts:
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, key))
        found += [(item, rank, key, -score)
                  for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def test_ranking_matches_a_plain_scorer(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "naïve", "the", "The"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, weights, k=n))

    docs = [(i, text(rng.choice([3, 40, 200, 4000]))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!")]
    items = [(i, text(20)) for i in range(25)] + [(50, None), (51, ""), (52, "unseen"), (53, docs[7][1])]
    frame = spark.createDataFrame([(k, t, 1, 2) for k, t in docs],
                                  "doc_id long, text string, rank int, chunk int").repartition(5)
    bench = spark.createDataFrame(items + items[:3], "item_id long, text string")
    want = plain_ranking(docs, [i for i in items if i[1]])
    got = lexical_search.rank_documents(frame, bench)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == want
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 400)      # several blocks of queries
    assert sorted(map(tuple, lexical_search.rank_documents(frame, bench).collect())) == want


def test_ranking_of_odd_tables(spark):
    schema = "doc_id long, text string"
    items = spark.createDataFrame([(None, "red fox"), (1, "red")], "item_id long, text string")
    none = spark.createDataFrame([], schema)
    assert lexical_search.rank_documents(none, items).collect() == []
    docs = spark.createDataFrame([(None, "red fox"), (3, "red fox"), (3, "red fox"), (4, "blue")], schema)
    got = [(r.item_id, r.rank, r.doc_id) for r in lexical_search.rank_documents(docs, items).collect()]
    assert sorted(got, key=str) == sorted([(i, rank, doc) for i in (None, 1)
                                           for rank, doc in ((1, None), (2, 3), (3, 3))], key=str)
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
