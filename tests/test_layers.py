import os

import pytest
from pyspark.sql import functions as F
from cleanframe.plans import nulls
from cleanframe.sources.landing import drop_copies, number_lines

from .conftest import data_dir


def test_line_ids_have_no_gaps_and_whole_files_stay_where_they_are(spark):
    # Made-up lines for the test: file "b" lacks line 3, file "a" landed last.
    lines = [("b", 4, "2024-01-01"), ("b", 2, "2024-01-01"), ("c", 3, "2024-01-01"),
             ("c", 2, "2024-01-01"), ("a", 2, "2024-01-02"), ("b", 5, "2024-01-01")]
    df = (spark.createDataFrame(lines, "source_file string, source_line long, day string")
          .withColumn("loaded_at", F.col("day").cast("timestamp_ntz")))
    ids = {(r["source_file"], r["source_line"]): r["id"] for r in number_lines(df, "id", 11).collect()}
    assert ids == {("b", 2): 11, ("b", 4): 12, ("b", 5): 13, ("c", 2): 14, ("c", 3): 15, ("a", 2): 16}
    whole = number_lines(df.where("source_file <> 'b'"), "id")
    assert "rangepartitioning" not in whole._jdf.queryExecution().toString()
    assert sorted(r["id"] for r in whole.collect()) == [1, 2, 3]


def test_copies_are_dropped_where_line_numbers_have_gaps(spark):
    # Made-up lines for the test: 8 and 15 landed twice, 9 and 10 never.
    lines = [("a", n, "x") for n in (2, 7, 8, 8, 11, 12, 13, 14, 15, 15, 16)] + [("b", 8, "x")]
    df = (spark.createDataFrame(lines, "source_file string, source_line long, text string"))
    assert sorted(map(tuple, drop_copies(df).collect())) == sorted(set(lines))


@pytest.mark.parametrize("job,code", [(nulls.flag_null_mandatory_fields, "I016"),
                                      (nulls.flag_null_analytical_fields, "I001")])
def test_null_fields_are_logged(spark, job, code):
    rows = job(spark, data_dir("odd")).collect()
    assert rows and all(r["issue_id"] == code for r in rows)
