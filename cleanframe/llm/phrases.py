"""Phrases whose words occur together more often than apart, per language.

All phrases are counted with suffix trees cut off at four words.  Every word begins
a suffix: the phrase of up to four words from there.  A first pass counts words and
pairs of words.  A suffix ends early where a pair is too rare, as no frequent
phrase can go on there.  The suffixes are then grouped by the words they begin with,
so that a group fits in memory: by the first word, or by more of them where one word
or pair alone is too frequent.  Each group's tree is built on its own, and the count of
a phrase is the total of the leaves below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .membership import bitmap_of, may_hold
from .words import bounds_of, find_words, join_texts, mix, separators, text_blocks

WORDS = 4               # longest phrase
LEAST = 30              # occurrences of a phrase worth scoring
HELD_SHARE = 80         # a phrase with this percentage of its occurrences in a longer one is part of that
TOP = 2000              # phrases reported per language
GROUP_BYTES = 8 << 20   # text whose suffixes one group of trees holds, at most twice so much for one prefix
NO_LANG = "und"

BREAKS = separators((10, 13), *[(ord(c), ord(c)) for c in ".,;:!?"])
BETWEEN = separators((9, 13), (32, 32)) | BREAKS
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_SUFFIX = pa.schema([("lang", pa.string()), ("group", pa.int64()), ("n", pa.int64()),
                     ("phrase", pa.string())])
_SUFFIX_DDL = "lang string, group long, n long, phrase string"


def extend(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase and one more word."""
    return mix(prefix * _FACTOR + word)


class Block:
    """The words of some texts: offsets, hashes that differ between languages, and neighbours."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.data = join_texts(texts)
        self.starts, self.ends, (words,) = find_words(self.data, BETWEEN)
        known = sorted(set(langs))
        seeds = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang in known], np.uint64)
        number = np.array([known.index(lang) for lang in langs])
        self.bounds = bounds_of(texts, self.starts)
        self.lang = np.repeat(number, np.diff(self.bounds))
        self.langs = known
        self.words = extend(seeds[self.lang], words)
        breaks = np.cumsum(BREAKS[self.data], dtype=np.int64)[self.starts]
        # Whether a word and the next one are in the same piece of text.
        self.joined = np.append(breaks[1:] == breaks[:-1], False)[:len(breaks)]
        self.pairs = extend(self.words, np.roll(self.words, -1))

    def phrase(self, first: int, length: int) -> str:
        """Words in lower case, with one space between them."""
        raw = self.data[self.starts[first]:self.ends[first + length - 1]].tobytes()
        return b" ".join(raw.lower().replace(b"\t", b" ").split()).decode()


def blocks_of(batch: pa.RecordBatch):
    """The words of a batch with columns lang and text, a few megabytes at a time."""
    for first, texts in text_blocks(batch.column("text")):
        yield Block(texts, batch.column("lang").slice(first, len(texts)).to_pylist())


def _count_prefixes(batches):
    for batch in batches:
        for block in blocks_of(batch):
            keys, counts = np.unique(np.concatenate([block.words, block.pairs[block.joined]]),
                                     return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)],
                                             ["prefix", "n"])


def _suffixes(frequent: np.ndarray, heavy: np.ndarray, groups: int):
    """Suffixes of each block, equal ones counted together, with the group of their prefix."""
    def rows(batches):
        for batch in batches:
            for block in blocks_of(batch):
                n = len(block.words)
                totals = np.bincount(block.lang, minlength=len(block.langs))
                yield pa.RecordBatch.from_pylist(
                    [{"lang": lang, "group": 0, "n": int(total), "phrase": ""}
                     for lang, total in zip(block.langs, totals)],
                    schema=_SUFFIX)
                pair = block.joined & may_hold(frequent, block.pairs)
                depth = may_hold(frequent, block.words).astype(np.int64)
                for i in range(1, WORDS):
                    ahead = np.append(pair[i - 1:], np.zeros(i - 1, dtype=bool))[:n]
                    depth += (depth == i) & ahead
                at = np.flatnonzero(depth)
                whole = depth[at].astype(np.uint64)
                for i in range(WORDS):
                    there = depth[at] > i
                    whole[there] = extend(whole[there], block.words[at[there] + i])
                whole, first, counts = np.unique(whole, return_index=True, return_counts=True)
                at = at[first]
                prefix = block.words[at]
                long = np.isin(prefix, heavy)
                prefix[long] = block.pairs[at[long]]
                long &= np.isin(prefix, heavy)
                prefix[long] = whole[long]
                phrases = [block.phrase(i, d) for i, d in zip(at.tolist(), depth[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.langs).take(pa.array(block.lang[at])),
                     pa.array((mix(prefix) % np.uint64(groups)).astype(np.int64)), pa.array(counts),
                     pa.array(phrases, pa.string())], schema=_SUFFIX)
    return rows


def _count_tree(heavy: np.ndarray):
    """Build the tree of one group and return its frequent phrases with their counts."""
    def count(rows: pa.Table) -> pa.Table:
        block = Block([p.encode() for p in rows["phrase"].to_pylist()], rows["lang"].to_pylist())
        words, length = np.zeros((WORDS, len(rows)), np.uint64), np.diff(block.bounds)
        for i in range(WORDS):
            there = length > i
            words[i, there] = block.words[block.bounds[:-1][there] + i]
        order = np.lexsort(words[::-1])
        words = [w[order] for w in words]
        n, pair = np.array(rows["n"])[order], extend(words[0], words[1])
        # Of a prefix that is spread over groups, each group has a part of the count.
        spread = [np.isin(words[0], heavy), np.isin(pair, heavy)]
        new = np.zeros(len(n), dtype=bool)
        new[:1] = True
        found, sizes, counts = [], [], []
        for depth in range(WORDS):
            new[1:] |= words[depth][1:] != words[depth][:-1]
            node = np.flatnonzero(new)
            total = np.add.reduceat(n, node)
            keep = (words[depth][node] != 0) & ((total >= LEAST) | spread[min(depth, 1)][node])
            found.append(order[node[keep]])
            sizes += [depth + 1] * int(keep.sum())
            counts.append(total[keep])
        root = np.flatnonzero(words[0] == 0)
        found.append(order[root])
        sizes += [0] * len(root)
        counts.append(n[root])
        rows = rows.select(["lang", "phrase"]).take(pa.array(np.concatenate(found)))
        phrases = [" ".join(p.split(" ")[:s]) for p, s in zip(rows["phrase"].to_pylist(), sizes)]
        return pa.table({"lang": rows["lang"], "phrase": pa.array(phrases, pa.string()),
                         "words": pa.array(sizes, pa.int32()), "n": np.concatenate(counts)})

    count.__annotations__ = {"rows": pa.Table, "return": pa.Table}
    return count


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of up to four words that occur ``LEAST`` times: lang, phrase, words, n.

    A row with an empty phrase and 0 words holds the number of all words of a language.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANG)).alias("lang"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    prefixes = materialize(docs.mapInArrow(_count_prefixes, "prefix long, n long")
                           .groupBy("prefix").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST),
                           "phrase-prefixes")
    # At most a few prefixes per group of text can be so frequent.
    heavy = prefixes.where(F.col("n") > GROUP_BYTES // 8).select("prefix").toLocalIterator()
    heavy = np.sort(np.array([r["prefix"] for r in heavy], np.int64).view(np.uint64))
    suffixes = docs.mapInArrow(
        _suffixes(bitmap_of(prefixes, "prefix"), heavy, size // GROUP_BYTES + 1), _SUFFIX_DDL)
    return (suffixes.groupBy("group").applyInArrow(
                _count_tree(heavy), "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= LEAST) | (F.col("words") == 0)))


def _part(first, length) -> F.Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more, by how often they occur against their parts.

    Each phrase is cut where its parts are the most frequent: ``a`` occurrences,
    ``l`` and ``r`` those of the parts.  Phrases that mostly occur within a longer one are left out.
    """
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", _part(F.lit(1), F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.col("words")).alias("rest"))
    parts = counts.where("words > 0")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div cast(l + r as decimal(20,0))")
    best = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")),
                      ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")),
                  ["lang", "rest"])
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r"))
                                                .alias("cut")))
    longer = phrases.where("words > 2").select(
        "lang", "a", "words", "phrase",
        F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    longer = longer.select("lang", "a", "phrase", "size", F.explode(
        F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    around = (longer.groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase"))
              .agg(F.max("a").alias("held")))
    alone = best.join(around, ["lang", "phrase"], "left").where(
        F.expr(f"held is null or cast(held as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {HELD_SHARE}"))
    return alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``n`` is the number of words of the language.  Languages that are NULL count as
    ``und``; NULL and empty texts hold no phrases; a repeated text counts each time.
    """
    counts = materialize(count_phrases(docs, text, lang), "phrase-counts")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within slices of a language, as one task can't rank all phrases of a frequent one.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    ranked = (score_phrases(counts).withColumn("rank", F.row_number().over(part))
              .where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
              .where(F.col("rank") <= top))
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
