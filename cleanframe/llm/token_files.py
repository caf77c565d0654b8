"""Documents as files of token ids, in the order of their keys.

Each row of a token table is a segment of whole documents, their ids packed as
in ``simple8b``.  The files are written and read by Spark, so they can lie in
any store it reaches, and each is sorted, as is their sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .simple8b import Packed, pack, unpack
from .words import text_blocks

END_ID = 1
SEGMENT_IDS = 1 << 18     # ids after which a segment ends
TEXT_BYTES = 1 << 20      # text encoded at a time
FILE_BYTES = 1 << 26      # text of one file, written by one task
WORDS_HELD = 1 << 19      # words whose ids a task remembers
_WORDS_AT_ONCE = 3_000
_MARK = "\x01"            # stands between words that are encoded together

_SEGMENT = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("escapes", pa.binary()),
    ("blocks", pa.binary())])
_SEGMENT_DDL = ("part int, first long, n_ids long, doc_ids array<bigint>, lengths array<bigint>, "
                "words binary, escapes binary, blocks binary")


class Encoder:
    """Token ids of many texts, with the words of earlier texts remembered.

    Words can be encoded on their own where white space leaves no trace in the ids.
    Other vocabularies encode each text as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = (not any(c.isspace() for text in special for c in text)
                        and self._ids(["\n a  b \n"]) == [sum(self._ids(["a", "b"]), [])])
        # Vocabularies in lower case need each word once, but special tokens keep their case.
        normal = self.tokenizer.normalizer
        self.one_case = normal is not None and (
            normal.normalize_str(ascii_uppercase) == normal.normalize_str(ascii_lowercase))
        mark = self._ids([_MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else None
        self.special = [text.lower().encode() for text in special]
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _flat_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._ids(texts)
        return (np.array([i for ids in found for i in ids], np.uint32),
                np.array([len(ids) for ids in found], np.int64))

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and their number per word.

        One text of all words takes half the time of each on its own.  Where the words
        give the mark's id too, its places do not tell them apart, and each is encoded alone.
        """
        if self.mark is not None:
            ids = np.array(self._ids([f" {_MARK} ".join(words)])[0], np.uint32)
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(words) - 1:
                return np.delete(ids, marks), np.diff(marks, prepend=-1, append=len(ids)) - 1
        return self._flat_ids(words)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.begin = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        groups = [words[at:at + _WORDS_AT_ONCE] for at in range(0, len(words), _WORDS_AT_ONCE)]
        ids, sizes = zip((self.ids, np.zeros(0, np.int64)), *map(self._word_ids, groups))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.begin = np.append(self.begin, self.begin[-1] + np.cumsum(np.concatenate(sizes)))
        self.ids = np.concatenate(ids)

    def _read(self, text: bytes) -> str:
        lower = text.lower() if self.one_case else text
        return (text if any(s in lower for s in self.special) else lower).decode()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and their number per text."""
        texts = [self._read(text) for text in texts]
        if not self.by_word:
            return self._flat_ids(texts)
        if len(self.known) > WORDS_HELD:
            self._forget()
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        counts = [text.count("\n") + text.count(" ") + 1 for text in texts]
        words = "\n".join(texts).replace("\n", " ").split(" ")
        number = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(number < 0).tolist()
        self._learn(list({words[i] for i in new}))
        number[new] = [self.known[words[i]] for i in new]
        begin, size = self.begin[number], self.begin[number + 1] - self.begin[number]
        after = np.cumsum(size)
        at = np.repeat(begin - after + size, size) + np.arange(after[-1] if len(after) else 0)
        edges = np.concatenate([[0], after])[np.cumsum([0] + counts)]
        return self.ids[at], np.diff(edges)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts, each followed by ``end_id``, and write them to ``path`` by ascending key.

    NULL keys come first; documents with equal keys are ordered by a hash of their
    text.  NULL and empty texts hold the end id only.  ``tokenizer`` is a file that tasks can read.
    """
    def segment(part: int, first: int, keys: list, found: list) -> pa.RecordBatch:
        lengths = np.concatenate([sizes for _, sizes in found])
        packed = pack(np.concatenate([ids for ids, _ in found]))
        return pa.RecordBatch.from_pylist([{
            "part": part, "first": first, "n_ids": packed.n, "doc_ids": keys, "lengths": lengths.tolist(),
            "words": packed.words.tobytes(), "escapes": packed.escapes.tobytes(),
            "blocks": packed.blocks.tobytes()}], schema=_SEGMENT)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(tokenizer), TaskContext.get().partitionId()
        first, held, keys, found = 0, 0, [], []
        for batch in batches:
            for row, texts in text_blocks(batch.column("text"), TEXT_BYTES):
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                found.append((ids, sizes + 1))
                keys += batch.column("key").slice(row, len(texts)).to_pylist()
                held += len(ids)
                if held >= SEGMENT_IDS:
                    yield segment(part, first, keys, found)
                    first, held, keys, found = first + held, 0, [], []
        if found:
            yield segment(part, first, keys, found)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    # Few large files, as a word is encoded once per task.
    files = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES + 1
    order = [F.asc_nulls_first("key"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, _SEGMENT_DDL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start, ids.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian 32-bit integers.
    """
    table = spark.read.schema(_SEGMENT_DDL).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written file.
    parts = (table.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                packed = Packed(row["n_ids"], np.frombuffer(row["words"], np.uint64),
                                np.frombuffer(row["escapes"], np.uint32),
                                np.frombuffer(row["blocks"], np.uint32).reshape(-1, 2))
                ids, ends = unpack(packed).astype("<u4", copy=False), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["before"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return table.join(F.broadcast(parts), "part").mapInArrow(decode, "doc_id long, start long, ids binary")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = new_run_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
