"""Column helpers on odd values: amounts, dates, keys and text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cleanframe.functions import text as T
from cleanframe.functions import values as V


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def test_amounts(spark):
    vals = ["10", "+5.00", " 12.50 ", "12,50", "R$ 45.90", "1e5", "\t5", "-0.00", "0",
            "0.0000001", "-3", "", " ", None, "n/a", "5.", ".5"]
    df = one_column(spark, vals).select(
        "x", V.is_amount("x").alias("num"), V.is_positive_amount("x").alias("pos"),
        V.is_negative_amount("x").alias("neg"), V.is_invalid_amount("x").alias("bad"),
        V.amount("x").alias("v"))
    got = {r["x"]: (r["num"], r["pos"], r["neg"], r["bad"]) for r in df.collect()}
    assert got["10"] == (True, True, False, False)
    assert got["+5.00"] == (True, True, False, False)
    assert got[" 12.50 "] == (True, True, False, False)
    assert got["12,50"][:3] == (False, False, False) and got["12,50"][3]
    assert got["1e5"][3] and got["\t5"][3] and got["5."][3] and got[".5"][3]
    assert got["-0.00"] == (True, False, False, True)
    assert got["0.0000001"] == (True, True, False, False)
    assert got["-3"] == (True, False, True, True)
    assert got[""][3] and got[" "][3] and got["n/a"][3]
    assert got[None] == (None, None, None, False)


def test_dates(spark):
    vals = ["2021-02-30", "2023-1-5", "2024-02-29", "2025-01-01", "2025-01-02", "1999-12-31",
            "2000-01-01", "2023-01-01\n", "0000-00-00", "2019-13-01", "2023/01/01", None]
    rows = one_column(spark, vals).select("x", V.valid_day("x").alias("d")).collect()
    got = {r["x"]: r["d"] for r in rows}
    assert got["2024-02-29"] == dt.date(2024, 2, 29)
    assert got["2025-01-01"] == dt.date(2025, 1, 1)
    assert got["2000-01-01"] == dt.date(2000, 1, 1)
    for bad in ["2021-02-30", "2023-1-5", "2025-01-02", "1999-12-31", "2023-01-01\n",
                "0000-00-00", "2019-13-01", "2023/01/01", None]:
        assert got[bad] is None, bad


def test_key_text_and_date_pair(spark):
    df = spark.createDataFrame([("a", None), (None, "b")], "purchased_at string, delivered_at string")
    got = [r[0] for r in df.select(V.date_pair_text("purchased_at", "delivered_at")).collect()]
    assert got == ["purchased_at: a, delivered_at: ", "purchased_at: , delivered_at: b"]
    assert [r[0] for r in df.select(V.key_text("purchased_at")).collect()] == ["a", "<NULL>"]


@pytest.mark.parametrize("raw,digits,want", [
    ("  joão   d'ávila ", False, "Joao D'Avila"),
    ("Ana-Maria 2", False, "Anamaria"),
    ("SÃ£o Paulo", False, "Sao Paulo"),
    ("###", False, ""),
    ("Muñoz", False, "Muoz"),
    ("tv 4K (sala)", True, "Tv 4k Sala"),
    ("EletrÃ´nicos", True, "Eletranicos"),
    ("\tRIO\tde  janeiro ", False, "Riode Janeiro"),
    ("o'neil's  x", False, "O'Neil'S X"),
    (None, False, None),
])
def test_normalize_text(spark, raw, digits, want):
    df = spark.createDataFrame([(raw,)], "x string")
    assert df.select(T.normalize_text("x", digits)).first()[0] == want


def test_category_synonyms(spark):
    df = one_column(spark, ["EletrÃ´nicos", "eletronic", "Moveis", None])
    mapped = T.map_values(T.normalize_text("x", True), T.CATEGORY_SYNONYMS)
    assert [r[0] for r in df.select(mapped).collect()] == [
        "Eletronicos", "Eletronicos", "Moveis", None]


def test_long_values_do_not_exhaust_the_regex_engine(spark):
    # A made-up 20,000-word name, as long as the longest landed ones.
    long_name = " ".join(["Palavra"] * 20000)
    df = spark.createDataFrame([(long_name,), (long_name + "  x",)], "x string")
    got = [r[0] for r in df.select(T.is_spaced_words("x", "A-Za-z")).collect()]
    assert got == [True, False]
    assert len(df.select(T.normalize_text("x")).first()[0]) == len(long_name)


def test_fold_latin(spark):
    df = one_column(spark, ["SÃO", "Ñandú", "Ärger", "São\tPaulo "])
    got = [r[0] for r in df.select(T.fold_latin("x")).collect()]
    assert got == ["sao", "nandu", "arger", "sao\tpaulo "]


def test_trim_keeps_tabs(spark):
    df = one_column(spark, ["\t", "   ", ""])
    got = [r[0] for r in df.select(F.trim("x") == "").collect()]
    assert got == [False, True, True]
