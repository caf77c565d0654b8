import random

import pytest

from cleanframe.operators.integrity import prune_to_fixpoint
from cleanframe.plans import integrity as J

from .conftest import data_dir
from .oracle import assert_same, duck_rows, spark_rows

CASES = [
    (J.drop_items_unknown_product, J.DROP_ITEMS_UNKNOWN_PRODUCT_SQL),
    (J.drop_orders_unknown_customer, J.DROP_ORDERS_UNKNOWN_CUSTOMER_SQL),
    (J.drop_technical_orphans, J.DROP_TECHNICAL_ORPHANS_SQL),
    (J.flag_induced_orphans, J.FLAG_INDUCED_ORPHANS_SQL),
    (J.flag_childless_orders, J.FLAG_CHILDLESS_ORDERS_SQL),
    (J.drop_childless_orders, J.DROP_CHILDLESS_ORDERS_SQL),
    (J.flag_stranded_payments, J.FLAG_STRANDED_PAYMENTS_SQL),
    (J.cascade_delete_children, J.CASCADE_DELETE_CHILDREN_SQL),
    (J.cascade_orphans_to_fixpoint, J.CASCADE_TO_FIXPOINT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    path = data_dir(folder)
    got = spark_rows(job(spark, path))
    assert got
    assert_same(got, duck_rows(path, sql))


def plain_fixpoint(tables, links):
    """Removes rows without a parent one pass after the other."""
    tables = {name: list(rows) for name, rows in tables.items()}
    while True:
        before = {name: len(rows) for name, rows in tables.items()}
        for child, ck, parent, pk in links:
            keys = {row[pk] for row in tables[parent]} - {None}
            tables[child] = [row for row in tables[child] if row[ck] in keys]
        if before == {name: len(rows) for name, rows in tables.items()}:
            return tables


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fixpoint_of_tables_that_depend_on_each_other(spark, seed):
    """Removals run along a chain, as each table refers to the other by another key."""
    rng = random.Random(seed)
    chain = [{"x": i, "y": i} for i in range(8)]
    tables = {
        "a": chain + [{"x": rng.randrange(20, 40), "y": rng.choice([None, *range(20, 40)])}
                      for _ in range(60)],
        "b": [{"x": row["x"] + 1, "y": row["y"]} for row in chain]
        + [{"x": rng.choice([None, *range(20, 40)]), "y": rng.randrange(20, 40)} for _ in range(60)],
        "fixed": [{"x": i, "y": None} for i in range(38)],
        "leaf": [{"x": rng.choice([None, *range(40)]), "y": 0} for _ in range(60)] * 2}
    links = [("a", "y", "b", "y"), ("b", "x", "a", "x"), ("a", "x", "fixed", "x"), ("leaf", "x", "a", "x")]
    frames = {name: spark.createDataFrame([(r["x"], r["y"]) for r in rows], "x int, y int")
              for name, rows in tables.items()}
    got, want = prune_to_fixpoint(frames, links), plain_fixpoint(tables, links)
    for name, rows in want.items():
        assert sorted(map(tuple, got[name].collect()), key=str) == sorted(
            ((r["x"], r["y"]) for r in rows), key=str), name
    assert want["a"] and want["leaf"] and not any(row["x"] < 8 for row in want["a"])


def test_fixpoint_without_mutual_links(spark):
    frames = {"a": spark.createDataFrame([(1,), (2,), (None,)], "x int"),
              "b": spark.createDataFrame([(2,), (3,)], "x int"),
              "c": spark.createDataFrame([(2,), (2,), (1,)], "x int")}
    left = prune_to_fixpoint(frames, [("a", "x", "b", "x"), ("c", "x", "a", "x")])
    assert {name: [r.x for r in df.collect()] for name, df in left.items()} == {
        "a": [2], "b": [2, 3], "c": [2, 2]}
