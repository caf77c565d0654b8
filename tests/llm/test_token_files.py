"""Packed token ids: exact round trips.  All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest

from cleanframe.llm import simple8b, token_files
from tests.conftest import data_dir


@pytest.mark.parametrize("n", [0, 1, 59, 1023, 1024, 1025, 10_000])
@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2 ** 32])
def test_packed_ids_round_trip(n, top):
    rng = np.random.default_rng(n + top)
    ids = (top ** rng.random(n) - 1).astype(np.uint32)
    ids[rng.random(n) < 0.01] = 2 ** 32 - 1
    packed = simple8b.pack(ids)
    assert np.array_equal(simple8b.unpack(packed), ids)
    for block in range(0, len(packed.blocks) - 1, 3):
        part = ids[block * simple8b.BLOCK:(block + 1) * simple8b.BLOCK]
        assert np.array_equal(simple8b.unpack(packed, block, block + 1), part)


def test_large_ids_do_not_widen_small_ones():
    ids = np.arange(1024, dtype=np.uint32) % 3
    ids[::100] = 3_000_000_000
    packed = simple8b.pack(ids)
    assert len(packed.escapes) == 11
    assert len(packed.words) == -(-1024 // 30)


ODD = ["", None, "one", "One  two\n\nthree ", "tab\tand\rreturn\x1cmark\x85next wide", "it's\n'tis don't",
       "é ́ x́", "ΣΑΣ ΑΣ. ÀÉ", "<|endoftext|> a<|startoftext|>b", "<|ENDOFTEXT|> A", "ABC Abc aBc", "漢字 かな", "x" * 5000, "\x0b\x0c "]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_folder, monkeypatch, name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()] + [(10 ** 6 + i, t) for i, t in enumerate(ODD)]
    rows += [(None, "no key"), (5, "again"), (5, "again")]
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 5000)
    monkeypatch.setattr(token_files, "FILE_BYTES", 50_000)
    frame = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, part int")
    token_files.write_tokens(frame.repartition(7), f"{tmp_folder}/{name}", path)
    got = sorted((r.start, r.doc_id, zlib.crc32(r.ids), len(r.ids) // 4)
                 for r in token_files.read_tokens(spark, f"{tmp_folder}/{name}").collect())
    whole = Tokenizer.from_file(path)
    want = {}
    for key, text in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.setdefault(key, []).append((zlib.crc32(ids), len(ids)))
    assert [k for _, k, _, _ in got] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k or 0))
    assert [s for s, *_ in got] == np.cumsum([0] + [n for *_, n in got])[:-1].tolist()
    for key in want:
        assert sorted(want[key]) == sorted((c, n) for _, k, c, n in got if k == key)


def test_words_that_hold_the_mark_between_words():
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["a \x01 b", "\x01", "c\x01d e", "", "it's  <|endoftext|>x\n"]
    ids, sizes = encoder.encode([t.encode() for t in texts])
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == [i for w in want for i in w] and sizes.tolist() == [len(w) for w in want]


def test_no_documents(spark, tmp_folder):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(none, f"{tmp_folder}/none", path)
    assert token_files.read_tokens(spark, f"{tmp_folder}/none").collect() == []
