"""The whole corpus pipeline over a small corpus with odd rows.  All texts are made up for the test."""

import os
import random

from corpus_pipeline import STAGES, run

KEY = "Zx81kQp9LmW72bTr5Yh3VnA0"
ITEM = "Which of these seven rivers flows through the old town before it meets the sea?"


def corpus() -> tuple[list, list, dict[int, str]]:
    """Documents, labels and the texts that must come out, by key."""
    random.seed(11)
    words = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(400)]

    def text(n: int) -> str:
        return " ".join(random.choices(words, k=n))

    docs = {i: text(60) for i in range(300)}
    toxic = range(200, 300)
    for i in toxic:                                   # stand-ins for abusive words
        docs[i] += " vexgrub snarlpox" * 3
    labels = [(i, int(i in toxic)) for i in docs]
    docs |= {300: docs[0], 301: docs[1] + " more", 302: f"{text(30)} {ITEM} {text(30)}",
             303: f"{text(40)} {KEY} {text(5)}", 304: None, 305: "", 306: "word"}
    want = {i: t for i, t in docs.items() if i not in toxic and i not in (300, 301, 302, 304, 305)}
    want[303] = docs[303].replace(KEY, "[SECRET]")
    return [(i, t, "en", "web", len(t or "")) for i, t in docs.items()], labels, want


def test_every_clean_document_comes_out_once(spark, tmp_folder):
    docs, labels, want = corpus()
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": (labels, "doc_id long, toxic int"),
              "benchmark": ([(1, ITEM), (2, None)], "item_id long, text string")}
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(os.path.join(tmp_folder, f"{name}.parquet"))
    packed = [w for r in run(spark, tmp_folder).collect() for w in r.text.split()]
    assert sorted(packed) == sorted(w for t in want.values() for w in t.split())


def test_stages_keep_the_columns_of_documents(spark, tmp_folder):
    docs, labels, _ = corpus()
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    frame = spark.createDataFrame(docs[-8:], columns)
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_folder}/benchmark.parquet")
    for name, stage in STAGES[1:-1]:
        assert stage(spark, frame, tmp_folder).columns == frame.columns, name
