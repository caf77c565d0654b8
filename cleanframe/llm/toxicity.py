"""Toxicity of texts by a small convolutional network, trained on all labelled texts.

Each word is the sum of three hashed embeddings: of the whole word and of its
first four and six bytes, so inflected and unseen forms of a stem share what
was learned.  Filters of several widths slide over the words, the
strongest response of each filter over the whole text is kept (max pooling), and
a logistic layer turns those into one value.  The value at which a text
counts as toxic is calibrated per language; the language is told from the
text's own function words, so the score depends on the text alone.

Spark's tasks train side by side, each on its share of the texts, and after every pass over the
texts their networks are averaged.  Only the network and counts of bounded size reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .words import text_blocks, words_of

PREFIXES = (4, 6)
BUCKETS = 1 << 17
DIMENSIONS = 6
WIDTHS = (1, 2, 3)
FILTERS = 4              # per width
EPOCHS = 4
HELD_OUT = 5             # documents whose CRC-32 is a multiple of this are never learned from

# Frequent function words of each language, to tell the language of a text.
LANGUAGES = {
    "en": "the and of to that it is was for with",
    "de": "der die und das ist nicht ein den dem mit",
    "fr": "le les des est et une du dans pour qui",
    "es": "el los las una por y con del se no",
}
OTHER = len(LANGUAGES)


def _language_table() -> tuple[np.ndarray, np.ndarray]:
    words = [(w, i) for i, text in enumerate(LANGUAGES.values()) for w in text.split()]
    hashes, _ = words_of([w.encode() for w, _ in words])
    order = np.argsort(hashes[0])
    return hashes[0][order], np.array([i for _, i in words])[order]


def languages_of(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of the language whose function words are most frequent in each text."""
    known, language = _language_table()
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    hit = np.flatnonzero(known[at] == words)
    text = np.searchsorted(bounds, hit, side="right") - 1
    counts = np.zeros((len(bounds) - 1, OTHER + 1), dtype=np.int64)
    np.add.at(counts, (text, language[at[hit]]), 2)
    counts[:, OTHER] = 1                     # wins only where no function word occurs
    return counts.argmax(axis=1)


def bucket_words(hashes: Sequence[np.ndarray]) -> np.ndarray:
    """Embedding rows of each word, one column per hashed part."""
    return np.stack([(h >> np.uint64(20)) % np.uint64(BUCKETS) for h in hashes],
                    axis=1).astype(np.int32)


@dataclass
class Network:
    embeddings: np.ndarray           # bucket, dimension
    filters: list[np.ndarray]        # per width: offset, dimension, filter
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray           # per language, on the logit

    def tables(self) -> np.ndarray:
        """What each bucket adds to every filter at every offset, so scoring only looks up."""
        return np.concatenate([self.embeddings @ offset for f in self.filters for offset in f],
                              axis=1).astype(np.float32)

    def without_embeddings(self) -> Network:
        """What scoring needs beside the tables."""
        return Network(np.zeros((0, 0)), [], self.filter_bias, self.weights, self.bias, self.thresholds)

    def flat(self) -> np.ndarray:
        """All that is learned, in rows of ``DIMENSIONS`` numbers: the embeddings, then the rest."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.filter_bias, self.weights,
                               [self.bias]]).astype(np.float32)
        rest = np.pad(rest, (0, -len(rest) % DIMENSIONS))
        return np.vstack([self.embeddings, rest.reshape(-1, DIMENSIONS)])

    @classmethod
    def from_flat(cls, flat: np.ndarray) -> Network:
        n = len(WIDTHS) * FILTERS
        sizes = [w * DIMENSIONS * FILTERS for w in WIDTHS] + [n, n, 1]
        *filters, filter_bias, weights, bias, _ = np.split(flat[BUCKETS:].ravel(), np.cumsum(sizes))
        return cls(flat[:BUCKETS].copy(),
                   [f.reshape(w, DIMENSIONS, FILTERS).copy() for f, w in zip(filters, WIDTHS)],
                   filter_bias.copy(), weights.copy(), float(bias[0]), np.zeros(OTHER + 1))


def logits(rows: np.ndarray, bounds: np.ndarray, tables: np.ndarray, net: Network) -> np.ndarray:
    """The network's value for each text; one without words has all filters at zero."""
    sums = tables[rows[:, 0]]
    for part in range(1, rows.shape[1]):
        sums += tables[rows[:, part]]
    pooled = np.zeros((len(bounds) - 1, len(WIDTHS) * FILTERS), dtype=np.float32)
    column = 0
    for k, width in enumerate(WIDTHS):
        value = sums[:, column:column + FILTERS].copy()
        for offset in range(1, width):
            at = column + offset * FILTERS
            value[:-offset or None] += sums[offset:, at:at + FILTERS]
        column += width * FILTERS
        size = np.diff(bounds)
        for last in range(1, width):         # windows that would reach into the next text
            value[bounds[1:][size >= last] - last] = -np.inf
        full = np.flatnonzero(size >= width)
        if len(full):
            begins = bounds[:-1][size > 0]
            best = np.maximum.reduceat(value, begins, axis=0)[np.isin(np.flatnonzero(size > 0), full)]
            span = slice(k * FILTERS, (k + 1) * FILTERS)
            pooled[full, span] = np.maximum(best + net.filter_bias[span], 0)
    return pooled @ net.weights + net.bias


def _start(seen: np.ndarray, size: np.ndarray, seed: int = 1) -> Network:
    """A network whose first embedding dimension is the log-odds of each bucket.

    ``seen`` has the texts of each label that hold each bucket, ``size`` all texts of each label.
    Odds of buckets seen in few texts are drawn towards zero.
    """
    rng = np.random.default_rng(seed)
    odds = np.diff(np.log((seen + 0.5) / (size[:, None] + 1)), axis=0)[0]
    odds *= seen.sum(axis=0) / (seen.sum(axis=0) + 3)
    embeddings = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = odds
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, :] = rng.uniform(0.3, 0.7, (len(f), FILTERS)) / len(f)
    n = len(WIDTHS) * FILTERS
    return Network(embeddings, filters, np.zeros(n, np.float32),
                   np.full(n, 1 / n, np.float32), -1.0, np.zeros(OTHER + 1))


def _step(net: Network, rows: np.ndarray, label: int, rate: float) -> None:
    words = net.embeddings[rows].sum(axis=1)
    active, pooled = [], np.zeros(len(net.weights), np.float32)
    for k, f in enumerate(net.filters):
        if len(words) < len(f):
            continue
        n = len(words) - len(f) + 1
        value = sum(words[j:j + n] @ f[j] for j in range(len(f)))
        span = slice(k * FILTERS, (k + 1) * FILTERS)
        best = value.argmax(axis=0)
        pooled[span] = np.maximum(value[best, range(FILTERS)] + net.filter_bias[span], 0)
        active.append((k, f, best))
    logit = float(pooled @ net.weights + net.bias)
    error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label
    if abs(error) < 0.01:
        return
    down = error * net.weights * (pooled > 0)
    net.weights -= rate * error * pooled
    net.bias -= rate * error
    net.filter_bias -= rate * down
    for k, f, best in active:
        pull = down[k * FILTERS:(k + 1) * FILTERS]
        for j in range(len(f)):
            at = best + j
            change = pull[:, None] * f[j].T              # filter, dimension
            f[j] -= rate * 0.1 * (words[at] * pull[:, None]).T
            for part in range(rows.shape[1]):
                np.subtract.at(net.embeddings, rows[at, part], rate * change)


def calibrate(values: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The value that parts the classes with the best F1, in the middle of its gap."""
    order = np.argsort(-values)
    hits = np.cumsum(weight[order] * toxic[order])
    taken = np.cumsum(weight[order])
    f1 = 2 * hits / (taken + hits[-1])
    ranked = np.append(values[order], values.min() - 2)
    f1[ranked[:-1] == ranked[1:]] = -1       # no threshold parts equal values
    best = int(np.argmax(f1))
    return float((ranked[best] + ranked[best + 1]) / 2)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled text that may be learned from, its label, and whether it is kept for calibration."""
    usable = (labels.where("toxic in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .where(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT != 0))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    return materialize(docs.select("doc_id", "text").join(usable, "doc_id")
                       .select("text", "toxic", aside.alias("aside")), "labelled-texts")


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Labels, word hashes, embedding rows and bounds of the texts, some MB at a time."""
    for batch in batches:
        for first, texts in text_blocks(batch.column("text"), 1 << 20):
            hashes, bounds = words_of(texts, PREFIXES)
            toxic = batch.column("toxic").slice(first, len(texts)).to_numpy()
            yield toxic, hashes[0], bucket_words(hashes), bounds


def _numbers(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.stack([table[c].to_numpy() for c in columns], axis=1)


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many texts of each label hold each bucket."""
    def count(batches):
        seen = np.zeros((2, BUCKETS), dtype=np.int64)
        for toxic, _, rows, bounds in _blocks(batches):
            for label, begin, end in zip(toxic, bounds[:-1], bounds[1:]):
                seen[label, np.unique(rows[begin:end])] += 1
        slots = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), *map(pa.array, seen[:, slots])],
                                         ["slot", "clean", "toxic"])

    found = (texts.mapInArrow(count, "slot long, clean long, toxic long").groupBy("slot")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    seen = np.zeros((2, BUCKETS))
    seen[:, found["slot"].to_numpy()] = _numbers(found, ["clean", "toxic"]).T
    return seen


def learn(texts: DataFrame, net: Network, rates: Sequence[float], seed: int) -> Network:
    """One pass over all texts: each task takes its own steps from ``net``, and the results are averaged.

    A number is averaged over the tasks that changed it, so words that few texts hold are
    learned as fast as others.
    """
    before, columns = net.flat(), [f"d{i}" for i in range(DIMENSIONS)]

    def steps(batches):
        own, rng = Network.from_flat(before), np.random.default_rng(seed)
        for toxic, _, rows, bounds in _blocks(batches):
            for i in rng.permutation(len(toxic)):
                if bounds[i] < bounds[i + 1]:
                    _step(own, rows[bounds[i]:bounds[i + 1]], toxic[i], rates[toxic[i]])
        after = own.flat()
        slots = np.flatnonzero((after != before).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(slots), *map(pa.array, after[slots].T.copy())],
                                         ["slot", *columns])

    found = (texts.mapInArrow(steps, ", ".join(["slot long", *(f"{c} float" for c in columns)]))
             .groupBy("slot").agg(*[F.avg(c).alias(c) for c in columns]).toArrow())
    after = before.copy()
    after[found["slot"].to_numpy()] = _numbers(found, columns)
    return Network.from_flat(after)


def value_counts(texts: DataFrame, net: Network) -> tuple[np.ndarray, ...]:
    """Languages, labels and values of all texts, with how many share them; values to a thousandth."""
    tables, small = net.tables(), net.without_embeddings()

    def values(batches):
        for toxic, words, rows, bounds in _blocks(batches):
            value = np.clip(logits(rows, bounds, tables, small), -30, 30)
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages_of(words, bounds)), pa.array(toxic.astype(np.int64)),
                 pa.array(np.rint(value * 1000).astype(np.int64))], ["language", "toxic", "value"])

    found = (texts.mapInArrow(values, "language long, toxic long, value long")
             .groupBy("language", "toxic", "value").count().toArrow())
    language, toxic, value, count = _numbers(found, ["language", "toxic", "value", "count"]).T
    return language, toxic, value / 1000, count


def train(docs: DataFrame, labels: DataFrame, least: int = 20) -> Network:
    """Fit on four fifths of all labelled texts and calibrate thresholds on the rest.

    With fewer than ``least`` toxic texts to calibrate on, all texts serve for both; a language with
    fewer uses the threshold of all languages together.
    """
    texts = labelled_texts(docs, labels)
    total = {(r["aside"], r["toxic"]): r["count"] for r in texts.groupBy("aside", "toxic").count().collect()}
    fitted = check = texts
    if total.get((True, 1), 0) >= least:
        fitted, check = texts.where("not aside"), texts.where("aside")
        total = {k: n for k, n in total.items() if not k[0]}
    size = np.array([sum(n for (_, label), n in total.items() if label == k) for k in (0, 1)])
    if not size[1]:
        net = _start(np.zeros((2, BUCKETS)), size)
        net.thresholds[:] = 10.0
        return net
    net = _start(count_buckets(fitted), size)
    share = np.minimum(size.sum() / (2 * np.maximum(size, 1)), 5.0)      # classes count alike
    for epoch in range(EPOCHS):
        net = learn(fitted, net, 0.05 / (1 + epoch) * share, epoch)
    language, toxic, values, count = value_counts(check, net)
    net.thresholds[:] = calibrate(values, toxic, count)
    for code in range(OTHER + 1):
        own = language == code
        if (toxic * count)[own].sum() >= least:
            net.thresholds[code] = calibrate(values[own], toxic[own], count[own])
    return net


def toxicity(text: str | Column, net: Network) -> Column:
    """Score from 0 to 1, 0.5 at the threshold of the text's language; NULL reads as empty."""
    tables, small = net.tables(), net.without_embeddings()

    def score(column: pa.Array) -> pa.Array:
        found = []
        for _, texts in text_blocks(column, 1 << 20):
            hashes, bounds = words_of(texts, PREFIXES)
            value = (logits(bucket_words(hashes), bounds, tables, small)
                     - small.thresholds[languages_of(hashes[0], bounds)])
            found.append(1 / (1 + np.exp(-np.clip(value, -30, 30))))
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    net = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity("text", net).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
