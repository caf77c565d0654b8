import pytest

from cleanframe.plans import profiling as J

from .conftest import data_dir
from .oracle import assert_same, duck_rows, spark_rows

CASES = [
    (J.profile_row_counts, J.ROW_COUNTS_SQL),
    (J.profile_null_counts, J.NULL_COUNTS_SQL),
    (J.profile_duplicate_keys, J.DUPLICATE_KEYS_SQL),
    (J.profile_name_pattern_violations, J.NAME_PATTERN_VIOLATIONS_SQL),
    (J.profile_spelling_variants, J.SPELLING_VARIANTS_SQL),
    (J.profile_orphan_references, J.ORPHAN_REFERENCES_SQL),
    (J.profile_non_positive_amounts, J.NON_POSITIVE_AMOUNTS_SQL),
    (J.profile_negative_freight, J.NEGATIVE_FREIGHT_SQL),
    (J.profile_sigma_outliers, J.SIGMA_OUTLIERS_SQL),
    (J.profile_freight_ratio_outliers, J.FREIGHT_RATIO_OUTLIERS_SQL),
    (J.profile_malformed_dates, J.MALFORMED_DATES_SQL),
    (J.profile_dates_out_of_range, J.DATES_OUT_OF_RANGE_SQL),
    (J.profile_date_sequence, J.DATE_SEQUENCE_SQL),
    (J.profile_blank_strings, J.BLANK_STRINGS_SQL),
    (J.profile_date_illegal_chars, J.DATE_ILLEGAL_CHARS_SQL),
    (J.profile_dates_with_time, J.DATES_WITH_TIME_SQL),
    (J.profile_impossible_dates, J.IMPOSSIBLE_DATES_SQL),
    (J.profile_key_skew, J.KEY_SKEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    path = data_dir(folder)
    got = spark_rows(job(spark, path))
    assert got, "the profile found nothing on data built to have findings"
    assert_same(got, duck_rows(path, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    from cleanframe.sources.landing import RAW_TABLES

    from .oracle import duck
    path = data_dir(folder)
    got = {(r[0], r[1]): r[2] for r in J.approx_distinct_profile(spark, path).collect()}
    con = duck(path)
    for table, cols in RAW_TABLES.items():
        for c in cols:
            exact = con.execute(f"SELECT count(DISTINCT {c}) FROM {table}").fetchone()[0]
            assert abs(got[(table, c)] - exact) <= 0.05 * exact, (table, c, got[(table, c)], exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    import math

    from .oracle import duck
    path = data_dir(folder)
    con = duck(path)
    for table, column, q, value in J.approx_amount_quantiles(spark, path).collect():
        values = sorted(v for (v,) in con.execute(
            f"SELECT TRY_CAST(trim({column}) AS DOUBLE) FROM (SELECT DISTINCT * FROM {table}) "
            f"WHERE regexp_full_match(trim({column}), '[+-]?[0-9]+(\\.[0-9]+)?')").fetchall())
        n = len(values)
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == value]
        assert positions, (table, column, q, value)
        best = min(abs(p - target) for p in positions)
        assert best <= 0.01 * n, (table, column, q, value, best, n)


# Profiles that look at one row at a time, with the columns that hold the key and the value found.
ROW_PROFILES = [
    ("non_positive_amount", J.profile_non_positive_amounts, None),
    ("sigma_outlier", J.profile_sigma_outliers, None),
    ("negative_freight", J.profile_negative_freight, None),
    ("malformed_date", J.profile_malformed_dates, None),
    ("pattern_violation", J.profile_name_pattern_violations, "record_key"),
    ("freight_ratio_outlier", J.profile_freight_ratio_outliers, "order_id"),
    ("date_out_of_range", J.profile_dates_out_of_range, "order_id"),
    ("date_sequence", J.profile_date_sequence, "order_id"),
    ("blank_date", J.profile_blank_strings, "order_id"),
    ("date_illegal_chars", J.profile_date_illegal_chars, "order_id"),
    ("date_with_time", J.profile_dates_with_time, "order_id"),
    ("impossible_date", J.profile_impossible_dates, "order_id"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_scan_finds_what_each_profile_finds(spark, folder):
    def finding(name, key, row):
        if "delivered_at" in row:
            value = f"{row['purchased_at'] or ''} | {row['delivered_at'] or ''}"
        else:
            value = row["value"] if "value" in row else row["freight_value"]
        return name, row.get("column_name"), key and row[key], value, row.get("row_count", 1)

    path = data_dir(folder)
    want = [finding(name, key, row.asDict()) for name, job, key in ROW_PROFILES
            for row in job(spark, path).collect()]
    named = {name for name, column, *_ in want if column}
    found = J.profile_rows(spark, path)
    got = [(r.profile, r.column_name if r.profile in named else None, r.record_key, r.value, r.row_count)
           for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 5
