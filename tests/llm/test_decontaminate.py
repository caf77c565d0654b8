"""The search for benchmark items against a plain edit-distance table.  All texts are made up."""

import random

import pytest

from cleanframe.llm import decontaminate as D


def plain_distance(pattern, text):
    """Least edit distance between ``pattern`` and any part of ``text``, from the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(text, edits, rng):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice([[], [rng.choice("abcxyz ")], [chars[at], rng.choice("abcxyz")]])
    return "".join(chars)


@pytest.mark.parametrize("phrase", ["what is the sum of ", "a b ", "the cat sat on the mat. "])
def test_no_occurrence_within_the_budget_is_lost(phrase):
    rng = random.Random(5)
    for trial in range(60):
        items = [D.Item(n, D.normalize(phrase * rng.randint(2, 4) + tail))
                 for n, tail in enumerate(["seven and nine?", "seven", "blue " + phrase])]
        pieces = D._automaton(items)
        item = rng.choice(items)
        text = D.normalize(phrase * rng.randint(0, 3) + "so "
                           + edited(item.text, rng.randint(0, item.budget), rng) + " " + phrase)
        want = {n: d for n, i in enumerate(items)
                if (d := plain_distance(i.text, text)) <= i.budget and len(i.text) >= D.LEAST_CHARS}
        got = {n: d for n, d in D.items_in(text, items, pieces).items()
               if len(items[n].text) >= D.LEAST_CHARS}
        assert got == want


def test_short_items_count_as_whole_words(spark):
    benchmark = spark.createDataFrame(
        [(1, "Who  wrote it?"), (2, "art"), (3, " "), (4, None), (None, "wrote"), (5, "東京"), (5, "東京")],
        "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "So who wrote\nit? I ask."), (2, "A part of the start"), (3, "Art."), (4, "私は東京に行く"),
         (5, None), (6, "")], "doc_id long, text string")
    found = {tuple(r) for r in D.contaminated(docs, benchmark).collect()}
    assert found == {(1, 1, 0), (3, 2, 0), (4, 5, 0)}
    assert {r.doc_id for r in D.drop_contaminated(docs, benchmark).collect()} == {2, 5, 6}
