"""Removed passages against a plain search for repeated runs.  All texts are made up for the tests."""

import random

import numpy as np

from cleanframe.llm import repeated_passages as P


def plain_removal(rows):
    """Each text without the words that a run covers which an earlier place has too."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0))
    seen, kept = set(), {}
    for i in order:
        text = rows[i][1]
        begin, end, runs = P.runs_of(P.Words([(text or "").encode()]))
        gone = {w for b, e, r in zip(begin, end, runs.tolist()) if r in seen
                for w in range(b, e)}
        local = set()
        for b, e, r in zip(begin, end, runs.tolist()):
            if r in local:
                gone |= set(range(b, e))
            local.add(r)
        seen |= local
        kept[i] = [w for n, w in enumerate((text or "").split()) if n not in gone]
    return [kept[i] for i in range(len(rows))]


def test_removal_matches_a_plain_search(spark):
    rng = random.Random(4)

    def text(n):
        return "".join(f"w{rng.randrange(4000)}" + rng.choice([" "] * 12 + [", ", ". ", "\n"]) for _ in range(n))

    shared = [text(70) for _ in range(12)]
    rows = [(i, " ".join(rng.choice([text(rng.randint(1, 60)), rng.choice(shared)]) for _ in range(6)))
            for i in range(150)]
    rows += [(200 + i, shared[0]) for i in range(40)] + [(300, text(90) + shared[1] * 2), (301, None), (302, "")]
    docs = spark.createDataFrame([(k, t, 7, "x") for k, t in rows],
                                 "doc_id long, text string, n_removed int, run string").repartition(5)
    out = P.remove_repeated(docs)
    assert out.columns == ["doc_id", "text", "run", "n_removed"]
    found = {r.doc_id: r for r in out.collect()}
    for (key, text), want in zip(rows, plain_removal(rows)):
        assert (found[key].text or "").split() == want
        assert found[key].n_removed == len((text or "").split()) - len(want)


def test_rows_without_a_key_of_their_own(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(None, f"First. {passage}"), (None, f"First. {passage}"), (5, f"Then {passage}. End"), (5, "Other."),
            (5, "Other.")]
    found = P.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((r.doc_id or 0, r.text) for r in found)
    assert texts[:2] == [(0, f"First. {passage}")] * 2 and texts[2:4] == [(5, "Other.")] * 2
    assert len(texts[4][1].split()) < 20


def test_wide_characters_keep_their_places():
    text = " 春天来了。  the river 河水上涨 end\n"
    words = P.Words([text.encode()])
    assert len(words.starts) == 12
    kept, n = P.without_words(text.encode(), np.array([[4, 7], [5, 8]]))
    assert (kept, n) == (" 春天来了水上涨 end", 4)
