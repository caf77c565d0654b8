"""Properties of the operators on generated rows."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cleanframe.functions import values as V
from cleanframe.operators import audit as A
from cleanframe.operators import integrity as I
from cleanframe.operators import rules as R

keys = st.sampled_from(["a", "b", "c", "A", "a ", None])
amounts = st.sampled_from(["10", "0", "-1", "", "12,5", None, "7.25", "1000"])

SCHEMA = ("order_id string, product_id string, price string, source_file string, "
          "source_line long, loaded_at timestamp_ntz")


def frame(spark, rows, parts):
    import datetime as dt
    data = [(o, p, v, f"f{i % 3}", i, dt.datetime(2024, 1, 1 + i % 5))
            for i, (o, p, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


def collected(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


settings.register_profile("spark", max_examples=8, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")


@given(st.lists(st.tuples(keys, keys, amounts), min_size=1, max_size=25))
def test_drop_orphans_splits_the_input(spark, rows):
    items = frame(spark, rows, 3)
    parents = spark.createDataFrame([("a",), ("A",), (None,)], "product_id string")
    res = I.drop_orphans(items, parents, "product_id", "product_id", "order_id", "t", "p")
    kept, gone = collected(res.data), collected(res.changes)
    assert sorted(kept + gone) == collected(items)
    assert all(r[1] in ("a", "A") for r in kept)
    assert res.issues.count() == len(gone) == res.orphans.count()


@given(st.lists(st.tuples(keys, keys, amounts), min_size=1, max_size=25))
def test_results_do_not_depend_on_partitioning(spark, rows):
    one, many = frame(spark, rows, 1), frame(spark, rows, 7)
    for op in (lambda d: R.deduplicate(d, "order_id", "t").data,
               lambda d: R.nullify_non_positive(d, "price", "order_id", "t").data,
               lambda d: R.winsorize(d, "price", "order_id", "t").data):
        assert collected(op(one)) == collected(op(many))


@given(st.lists(st.tuples(keys, keys, amounts), min_size=1, max_size=25))
def test_nullify_keeps_every_row(spark, rows):
    items = frame(spark, rows, 2)
    res = R.nullify_non_positive(items, "price", "order_id", "t")
    assert res.data.count() == items.count()
    left = res.data.where(F.col("price").isNotNull())
    assert left.where(~V.is_positive_amount("price")).count() == 0


def test_appending_the_same_findings_twice_adds_nothing(spark):
    items = frame(spark, [("a", "x", "0"), ("a", "y", "-1"), ("b", "x", "5")], 2)
    found = R.nullify_non_positive(items, "price", "order_id", "t").issues
    catalog = A.issue_kinds(spark)
    empty = spark.createDataFrame([], ", ".join(
        f"{c} {t}" for c, t in [("issue_log_id", "long"), ("issue_id", "string"),
                                ("table_name", "string"), ("column_name", "string"),
                                ("record_id", "string"), ("detected_value", "string"),
                                ("detection_rule", "string"), ("severity", "string"),
                                ("status", "string"), ("detected_at", "timestamp_ntz"),
                                ("pipeline_stage", "string"), ("analyst_note", "string"),
                                ("resolved_at", "timestamp_ntz")]))
    first = A.append_issues(empty, A.log_rows(found, catalog, 1))
    assert first.count() == 2
    log = empty.unionByName(first)
    again = A.append_issues(log, A.log_rows(found, catalog, A.next_id(log, "issue_log_id")))
    assert again.count() == 0


@pytest.mark.parametrize("module,job", [
    ("cleanframe.plans.profiling", "profile_sigma_outliers"),
    ("cleanframe.plans.gold", "gold_category_revenue"),
    ("cleanframe.plans.gold", "gold_delivery_times"),
    ("cleanframe.plans.integrity", "cascade_delete_children"),
    ("cleanframe.plans.repairs", "item_price_repair_report"),
])
def test_plans_stay_in_the_jvm(spark, module, job):
    import importlib

    from .conftest import data_dir
    df = getattr(importlib.import_module(module), job)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan
