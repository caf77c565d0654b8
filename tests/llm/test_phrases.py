"""Phrase counts and scores against plain counting.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from cleanframe.llm import phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, least=30, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        kept = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in kept.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i:i + size]] = max(held[p[i:i + size]], a)
        scored = []
        for p, a in kept.items():
            if 100 * held[p] < 80 * a:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for
                  rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_phrases_match_plain_counting(spark, monkeypatch):
    rng = random.Random(2)
    common = [f"w{i}" for i in range(12)] + ["É", "New", "new york"]
    fixed = ["on the other hand", "New  York\tCity", "as well as", "a a a a a a"]

    def text():
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(common) for _ in range(60)]
        return "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "\x0b"]) for p in parts)

    rows = [(rng.choice(["en", "en", "de", None, "und"]), text()) for _ in range(900)]
    rows += [("en", None), ("fr", ""), ("fr", " , ")] + [("en", "of the same kind. " * 50)] * 20
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows],
                                 "lang string, text string, n int, phrase string").repartition(6)
    want = plain_phrases(rows)
    assert len(want) > 100
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == want
    monkeypatch.setattr(phrases, "GROUP_BYTES", 4000)   # many groups, and prefixes spread over them
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == want


def test_phrases_of_nothing(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(none).collect() == []
