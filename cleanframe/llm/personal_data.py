"""Personal data in text: strict formats, and look-alikes judged by boosted trees.

Four strict formats (e-mail addresses, IP addresses, payment cards and
international phone numbers) are always reported.  Looser patterns with high
recall propose further, overlapping spans.  Boosted trees score each proposal
by its format and by the words before it; those over a threshold calibrated
for their kind are reported too.

Everything runs as Spark expressions.  Features are small whole numbers, so
all proposals of a corpus fold into one row per combination of values.  That
table is small whatever the size of the corpus, and the trees are
fitted to its counts.  They learn from the strict hits, but do not see what makes
these strict (a plus sign with its country code, an "@"), so they also accept
proposals that are alike in all else.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

KINDS = ("email", "ip", "card", "phone")

# Strict formats.  The lookbehind and the possessive repeats only keep long runs of
# one character class from being tried again at every offset; \G lets a match
# begin where the one before ended.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_IN_RANGE = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])" \
              r"(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"

# Proposals: addresses written out, and numbers in any grouping.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[\[(]at[\])])\x20?"
             r"[A-Za-z0-9-]{1,63}+(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9A-Za-z.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}+(?![0-9.])",
    "card": r"(?<![0-9A-Za-z.])[0-9]{4}+(?:[\x20./-]?[0-9]{3,6}+){2,4}+(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.])(?:\+|00|\()?[0-9](?:[\x20()./-]{0,2}[0-9]){8,14}+(?![0-9A-Za-z])",
}
# Words that announce each kind, looked for in the characters before a proposal.
CUES = {
    "email": r"(?i)(?:e-?mail|mailto|contact|write to|reach)[^\n]{0,12}$",
    "ip": r"(?i)(?:\bip\b|address|host|server|client|login from)[^\n]{0,12}$",
    "card": r"(?i)(?:card|visa|mastercard|amex|credit|payment)[^\n]{0,12}$",
    "phone": r"(?i)(?:phone|tel|call|mobile|cell|fax|whatsapp)[^\n]{0,12}$",
}
CONTEXT = 30
SPAN = "struct<start:int,kind:int,end:int>"


def positions(text: Column, pattern: str) -> Column:
    """Array of (start, match) for all matches of ``pattern``, leftmost and not overlapping.

    Splitting at the matches gives the text between them; the lengths of both
    add up to every start.  Offsets count code points.
    """
    pieces = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        F.transform(F.split(text, pattern, -1), F.length),
                        lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    empty = F.array().cast("array<struct<start:int,match:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(done, piece):
        begin = done["at"] + piece["gap"]
        one = F.struct(begin.cast("int").alias("start"), piece["match"].alias("match"))
        return F.struct((begin + F.length(piece["match"])).cast("int").alias("at"),
                        F.concat(done["found"], F.array(one)).alias("found"))

    found = F.aggregate(F.filter(pieces, lambda p: p["match"].isNotNull()), start, step,
                        lambda done: done["found"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def worth(i):
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(
            F.when(doubled > 9, doubled - 9).otherwise(doubled))

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0),
                        lambda acc, i: acc + worth(i))
    return total % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """The checks a match of a strict format has to pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(IP_IN_RANGE)
    number = digits(match)
    if kind == "card":
        return F.when(F.length(number).between(14, 19), passes_luhn(number)).otherwise(False)
    return F.length(number).between(10, 15)


def strict_spans(text: Column) -> Column:
    """Spans of the strict formats, ordered by start and then kind."""
    def of(number: int, kind: str) -> Column:
        valid = F.filter(positions(text, FORMATS[kind]), lambda p: is_valid(kind, p["match"]))
        return F.transform(valid, lambda p: F.struct(
            p["start"].alias("start"), F.lit(number).alias("kind"),
            (p["start"] + F.length(p["match"])).cast("int").alias("end")))

    return F.array_sort(F.concat(*[of(i, k) for i, k in enumerate(KINDS)]))


# Features of a proposal, each a small whole number.
FEATURES = ("kind", "digits", "groups", "marks", "check", "cue", "edge")


def plain_form(kind: str, match: Column) -> Column:
    """``match`` without what only a strict format has, so that look-alikes read the same."""
    if kind == "phone":
        return F.regexp_replace(match, r"^(?:\+|00)(?:[0-9]{1,3}[\x20./-]+(?=[(0-9]))?", "")
    if kind == "email":
        at = F.regexp_replace(match, r"\x20?(?:@|[\[(]at[\])])\x20?", "@")
        return F.regexp_replace(at, r"\x20?(?:\.|[\[(]dot[\])])\x20?", ".")
    return match


def proposals(text: Column) -> Column:
    """Proposed spans with their features."""
    def of(number: int, kind: str) -> Column:
        def features(p):
            match = plain_form(kind, p["match"])
            number_text = digits(match)
            before = F.substring(text, F.greatest(p["start"] - CONTEXT, F.lit(0)) + 1,
                                 F.least(p["start"], F.lit(CONTEXT)))
            size = F.length(number_text)
            check = (F.lit(True) if kind == "email" else match.rlike(IP_IN_RANGE)
                     if kind == "ip" else F.when(size.between(14, 19), passes_luhn(number_text))
                     .otherwise(False))
            return F.struct(
                p["start"].alias("start"), F.lit(number).alias("kind"),
                (p["start"] + F.length(p["match"])).cast("int").alias("end"),
                F.least(size, F.lit(20)).alias("digits"),
                F.least(F.size(F.split(match, "[^0-9]+")), F.lit(6)).alias("groups"),
                F.when(match.contains("("), 3).when(match.contains("-"), 2)
                .when(match.contains(" "), 1).otherwise(0).alias("marks"),
                check.cast("int").alias("check"),
                before.rlike(CUES[kind]).cast("int").alias("cue"),
                before.rlike(r"[\w.@]$").cast("int").alias("edge"))
        return F.transform(positions(text, PROPOSALS[kind]), features)

    return F.concat(*[of(i, k) for i, k in enumerate(KINDS)])


@dataclass(frozen=True)
class Tree:
    """One split on one feature and one more on each side; leaves hold log-odds."""

    split: tuple[str, int]
    sides: tuple[tuple[str, int], tuple[str, int]]
    leaves: tuple[float, float, float, float]

    def leaf(self, row: dict) -> int:
        right = row[self.split[0]] > self.split[1]
        feature, cut = self.sides[right]
        return 2 * right + (row[feature] > cut)

    def column(self, span: Column) -> Column:
        def side(i: int) -> Column:
            feature, cut = self.sides[i]
            return F.when(span[feature] > cut, self.leaves[2 * i + 1]).otherwise(self.leaves[2 * i])
        return F.when(span[self.split[0]] > self.split[1], side(1)).otherwise(side(0))


@dataclass(frozen=True)
class Model:
    trees: tuple[Tree, ...]
    thresholds: tuple[float, ...]   # least score of each kind; infinite where none is safe

    def accepts(self, span: Column) -> Column:
        if not self.trees:
            return F.lit(False)
        score = sum((t.column(span) for t in self.trees[1:]), self.trees[0].column(span))
        least = F.lit(math.inf)
        for kind, threshold in enumerate(self.thresholds):
            least = F.when(span["kind"] == kind, F.lit(threshold)).otherwise(least)
        return score >= least


def _gain(gradient: float, weight: float) -> float:
    return gradient * gradient / (weight + 1.0)


def _best_split(rows: Sequence[dict], cuts: Sequence[tuple[str, int]]) -> tuple[str, int]:
    def gain(cut):
        sums = [[0.0, 0.0], [0.0, 0.0]]
        for r in rows:
            side = sums[r[cut[0]] > cut[1]]
            side[0] += r["gradient"]
            side[1] += r["hessian"]
        return _gain(*sums[0]) + _gain(*sums[1])
    return max(cuts, key=gain)


def fit(counts: Sequence[dict], rounds: int = 20, rate: float = 0.5,
        precision: float = 0.99) -> Model:
    """Boosted trees on feature combinations with ``n`` proposals, ``hits`` of them strict.

    Proposals that are announced but not strict may well be personal data, so they
    are left out of ``n``: only unannounced ones count as misses.

    The threshold of a kind is the lowest score from which on at least
    ``precision`` of its proposals are strict.
    """
    rows = [{**r, "score": 0.0} for r in counts]
    cuts = [(f, v) for f in FEATURES for v in sorted({r[f] for r in rows})[:-1]]
    if not cuts or not any(r["hits"] for r in rows):
        return Model((), (math.inf,) * len(KINDS))
    trees = []
    for _ in range(rounds):
        for r in rows:
            chance = 1 / (1 + math.exp(-r["score"]))
            r["gradient"] = r["hits"] - r["n"] * chance
            r["hessian"] = r["n"] * chance * (1 - chance)
        split = _best_split(rows, cuts)
        halves = [[r for r in rows if (r[split[0]] > split[1]) == side] for side in (False, True)]
        sides = tuple(_best_split(half, cuts) for half in halves)
        shape = Tree(split, sides, (0.0,) * 4)
        sums = [[0.0, 0.0] for _ in range(4)]
        for r in rows:
            leaf = sums[shape.leaf(r)]
            leaf[0] += r["gradient"]
            leaf[1] += r["hessian"]
        tree = Tree(split, sides, tuple(rate * g / (h + 1.0) for g, h in sums))
        for r in rows:
            r["score"] += tree.leaves[tree.leaf(r)]
        trees.append(tree)
    return Model(tuple(trees), tuple(_threshold([r for r in rows if r["kind"] == k], precision)
                                     for k in range(len(KINDS))))


def _threshold(rows: list[dict], precision: float) -> float:
    best, n, hits = math.inf, 0, 0
    ranked = sorted(rows, key=lambda r: -r["score"])
    for score, group in itertools.groupby(ranked, key=lambda r: r["score"]):
        for r in group:
            n, hits = n + r["n"], hits + r["hits"]
        if hits >= precision * n:
            best = score
    return best - 1e-9


def find_personal_data(docs: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """``keys`` of every row of ``docs`` with ``strict`` and ``spans``, two arrays of spans.

    ``spans`` holds the strict ones and those the trees add, which never
    overlap a strict one; kinds are positions in ``KINDS``.  NULL and empty
    texts give empty arrays, repeated rows stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    plausible = body.rlike(r"[0-9@]|[\[(]at[\])]")
    none = F.array().cast(f"array<{SPAN}>")
    read = docs.select(
        *keys, F.when(plausible, strict_spans(body)).otherwise(none).alias("strict"),
        F.when(plausible, proposals(body)).alias("proposed"))
    read = materialize(read, "personal-data")
    same = F.exists("strict", lambda s: (s["kind"] == F.col("p.kind"))
                    & (s["start"] == F.col("p.start")) & (s["end"] == F.col("p.end")))
    combos = (read.select("strict", F.explode("proposed").alias("p"))
              .select(*[F.col(f"p.{f}") for f in FEATURES], same.cast("long").alias("hit"))
              .where("hit = 1 or cue = 0").groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("n"), F.sum("hit").alias("hits")))
    # At most one row per combination of feature values.
    model = fit([r.asDict() for r in combos.orderBy(*FEATURES).collect()])

    def fresh(p):
        return model.accepts(p) & ~F.exists(
            "strict", lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"]))

    added = F.transform(F.filter(F.coalesce("proposed", F.array()), fresh),
                        lambda p: F.struct(p["start"], p["kind"], p["end"]).cast(SPAN))
    return read.select(*keys, "strict",
                       F.array_sort(F.concat("strict", F.array_distinct(added))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per strict format, a digest, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])

    def count(kind: int) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(spans_text(F.col("strict")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
