"""Profiling jobs over the landed commerce tables.

They read the landed tables of a folder, count each landed line once, and
return findings for triage.  The SQL constants beside each job state the
same result for DuckDB over the same tables and are used to test the jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import LATIN_ACCENTED, LATIN_BASE, PT_ACCENTED, is_spaced_words
from ..functions.values import DATE_SHAPE, amount, is_negative_amount, is_non_positive_amount
from ..operators import profile as P
from ..operators.scalars import scalar
from ..sources.landing import LINE_ID, RAW_TABLES, landed_lines, read_table
from .layers import ingest_all, stage_as_folder
from .store import RunStore

# Characters allowed in the words of a customer name or city, and of a product name.
PERSON_WORD_CHARS = "A-Za-z" + PT_ACCENTED + "£'"
PRODUCT_WORD_CHARS = PERSON_WORD_CHARS + "0-9\"()\\-.,&"

ORDER_DATES = ["purchased_at", "delivered_at"]
ORDER_LINE_COLUMNS = ["source_file", "source_line", "order_id", "purchased_at", "delivered_at"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _tag(df: DataFrame, **values: str) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in values.items()], "*")


def profile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each landed table, each landed line once."""
    return _union([_tag(P.row_count(landed_lines(spark, folder, t, [], [])), table_name=t)
                   for t in RAW_TABLES])


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count "
    f"FROM (SELECT DISTINCT source_file, source_line FROM {t})" for t in RAW_TABLES)


def profile_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every business column of the five landed tables."""
    return _union([_tag(P.null_counts(landed_lines(spark, folder, t, cols, []), cols),
                        table_name=t) for t, cols in RAW_TABLES.items()])


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count_if({c} IS NULL)::BIGINT AS null_count FROM (SELECT DISTINCT * FROM {t})"
    for t, cols in RAW_TABLES.items() for c in cols)

_PRIMARY_KEYS = {"customers_raw": "customer_id", "products_raw": "product_id",
                 "orders_raw": "order_id"}


def profile_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values on two or more landed lines; NULL keys are one group."""
    return _union([_tag(P.duplicate_keys(landed_lines(spark, folder, t, [k], []), k),
                        table_name=t) for t, k in _PRIMARY_KEYS.items()])


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*)::BIGINT AS row_count "
    f"FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1"
    for t, k in _PRIMARY_KEYS.items())

_NAME_COLUMNS = [("customers_raw", "customer_id", "customer_name", PERSON_WORD_CHARS),
                 ("customers_raw", "customer_id", "customer_city", PERSON_WORD_CHARS),
                 ("products_raw", "product_id", "product_name", PRODUCT_WORD_CHARS)]


def profile_name_pattern_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Names and cities that are not single-spaced words of allowed characters."""
    return _union([
        _tag(P.pattern_violations(read_table(spark, folder, t), key, c, chars),
             table_name=t, column_name=c)
        for t, key, c, chars in _NAME_COLUMNS])


NAME_PATTERN_VIOLATIONS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, {key} AS record_key, "
    f"{c} AS value FROM {t} WHERE NOT regexp_full_match({c}, "
    f"'[{q}]+( [{q}]+)*')"
    for t, key, c, chars in _NAME_COLUMNS for q in [chars.replace("'", "''")])

_VARIANT_COLUMNS = [("customers_raw", "customer_city"), ("products_raw", "category")]


def profile_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """City and category spellings grouped by their case- and accent-folded form."""
    return _union([_tag(P.spelling_variants(landed_lines(spark, folder, t, [c], []), c),
                        table_name=t, column_name=c) for t, c in _VARIANT_COLUMNS])


SPELLING_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"lower(translate({c}, '{LATIN_ACCENTED}', '{LATIN_BASE}')) AS folded, "
    f"coalesce(list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)), []) AS spellings, "
    f"count(*)::BIGINT AS row_count FROM (SELECT DISTINCT * FROM {t}) GROUP BY folded"
    for t, c in _VARIANT_COLUMNS)

_ORPHAN_LINKS = [("order_items_raw", "product_id", "products_raw", "product_id"),
                 ("orders_raw", "customer_id", "customers_raw", "customer_id"),
                 ("payments_raw", "order_id", "orders_raw", "order_id")]


def profile_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose key has no parent, counted per missing value."""
    frames = []
    for child, ck, parent, pk in _ORPHAN_LINKS:
        counted = P.orphan_counts(landed_lines(spark, folder, child, [ck], []),
                                  read_table(spark, folder, parent), ck, pk)
        frames.append(_tag(counted, child_table=child, child_column=ck))
    return _union(frames)


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{ck}' AS child_column, {ck} AS missing_value, "
    f"count(*)::BIGINT AS row_count FROM (SELECT DISTINCT * FROM {c}) x "
    f"WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pk} = x.{ck}) GROUP BY {ck}"
    for c, ck, p, pk in _ORPHAN_LINKS)

_AMOUNT_COLUMNS = [("order_items_raw", "price"), ("payments_raw", "payment_value")]


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def profile_non_positive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Prices and payment values that are numbers at or below zero."""
    return _union([
        _tag(_value_counts(P.below_bound(landed_lines(spark, folder, t, [c], []), c), c),
             table_name=t, column_name=c) for t, c in _AMOUNT_COLUMNS])


_NUM = "regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?')"

NON_POSITIVE_AMOUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, "
    f"count(*)::BIGINT AS row_count FROM (SELECT DISTINCT * FROM {t}) "
    f"WHERE {_NUM.format(c=c)} AND trim({c})::DECIMAL(38,10) <= 0 GROUP BY {c}"
    for t, c in _AMOUNT_COLUMNS)


def profile_negative_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Freight values below zero; free shipping at zero is allowed."""
    items = landed_lines(spark, folder, "order_items_raw", ["freight_value"], [])
    return _value_counts(P.below_bound(items, "freight_value", inclusive=False),
                         "freight_value")


NEGATIVE_FREIGHT_SQL = (
    "SELECT freight_value AS value, count(*)::BIGINT AS row_count "
    "FROM (SELECT DISTINCT * FROM order_items_raw) "
    f"WHERE {_NUM.format(c='freight_value')} AND trim(freight_value)::DECIMAL(38,10) < 0 "
    "GROUP BY freight_value")


def profile_sigma_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Prices and payments above mean + 2 sample standard deviations of their column."""
    frames = []
    for t, c in _AMOUNT_COLUMNS:
        found = P.sigma_outliers(landed_lines(spark, folder, t, [c], []), c)
        counted = (found.groupBy(F.col(c).alias("value"), "threshold")
                   .agg(F.count(F.lit(1)).alias("row_count")))
        frames.append(_tag(counted, table_name=t, column_name=c))
    return _union(frames).select("table_name", "column_name", "value", "threshold",
                                 "row_count")


SIGMA_OUTLIERS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (WITH v AS (SELECT {c} AS value, CASE WHEN {_NUM.format(c=c)} "
    f"THEN trim({c})::DECIMAL(28,6)::DOUBLE END AS x FROM (SELECT DISTINCT * FROM {t})), "
    f"s AS (SELECT avg(x) + 2 * stddev_samp(x) AS threshold FROM v) "
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, value, threshold, "
    f"count(*)::BIGINT AS row_count FROM v, s WHERE x > threshold GROUP BY value, threshold)"
    for t, c in _AMOUNT_COLUMNS)


def profile_freight_ratio_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines whose freight is more than twice a positive price."""
    items = landed_lines(spark, folder, "order_items_raw",
                         ["order_id", "product_id", "price", "freight_value"], [])
    return P.ratio_outliers(items, "freight_value", "price").select(
        "source_file", "source_line", "order_id", "product_id", "price", "freight_value")


FREIGHT_RATIO_OUTLIERS_SQL = (
    "SELECT DISTINCT source_file, source_line, order_id, product_id, price, freight_value "
    "FROM order_items_raw "
    f"WHERE {_NUM.format(c='price')} AND {_NUM.format(c='freight_value')} "
    "AND trim(price)::DECIMAL(38,10) > 0 "
    "AND trim(freight_value)::DECIMAL(38,10) > 2 * trim(price)::DECIMAL(38,10)")


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return landed_lines(spark, folder, "orders_raw",
                        ["order_id", "purchased_at", "delivered_at"], [])


def profile_malformed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order date values not shaped yyyy-MM-dd, with their frequency."""
    orders = _orders(spark, folder)
    return _union([_tag(P.malformed_date_counts(orders, c), column_name=c)
                   for c in ORDER_DATES])


MALFORMED_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS row_count "
    f"FROM (SELECT DISTINCT * FROM orders_raw) WHERE {c} IS NOT NULL AND NOT "
    f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY {c}"
    for c in ORDER_DATES)


def profile_dates_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a date text before 2000, or a readable date after the run date."""
    return P.dates_out_of_range(_orders(spark, folder), ORDER_DATES).select(*ORDER_LINE_COLUMNS)


_ORDER_LINES = "SELECT DISTINCT source_file, source_line, order_id, purchased_at, delivered_at FROM orders_raw"
_LEAD_DAY = ("(CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE END)")

DATES_OUT_OF_RANGE_SQL = (
    f"{_ORDER_LINES} WHERE purchased_at < '2000-01-01' OR delivered_at < '2000-01-01' OR "
    f"{_LEAD_DAY.format(c='purchased_at')} > DATE '2025-01-01' OR "
    f"{_LEAD_DAY.format(c='delivered_at')} > DATE '2025-01-01'")


def profile_date_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose delivery text sorts before the purchase text."""
    return P.sequence_violations(_orders(spark, folder), "purchased_at",
                                 "delivered_at").select(*ORDER_LINE_COLUMNS)


DATE_SEQUENCE_SQL = f"{_ORDER_LINES} WHERE delivered_at < purchased_at"


def profile_blank_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose purchase or delivery date is '' or only spaces."""
    return P.blank_values(_orders(spark, folder), ORDER_DATES).select(*ORDER_LINE_COLUMNS)


BLANK_STRINGS_SQL = (f"{_ORDER_LINES} WHERE regexp_full_match(purchased_at, ' *') "
                     "OR regexp_full_match(delivered_at, ' *')")


def profile_date_illegal_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose dates hold a character other than digits and hyphens."""
    return P.illegal_characters(_orders(spark, folder), ORDER_DATES).select(*ORDER_LINE_COLUMNS)


DATE_ILLEGAL_CHARS_SQL = (f"{_ORDER_LINES} WHERE regexp_matches(purchased_at, '[^0-9-]') "
                          "OR regexp_matches(delivered_at, '[^0-9-]')")


def profile_dates_with_time(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose dates carry a time part."""
    return P.dates_with_time(_orders(spark, folder), ORDER_DATES).select(*ORDER_LINE_COLUMNS)


_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"
DATES_WITH_TIME_SQL = (
    f"{_ORDER_LINES} WHERE contains(purchased_at, 'T') OR contains(delivered_at, 'T') "
    f"OR regexp_matches(purchased_at, '{_TIME}') OR regexp_matches(delivered_at, '{_TIME}')")


def profile_impossible_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with well-shaped dates that are not real calendar days."""
    return P.impossible_dates(_orders(spark, folder), ORDER_DATES).select(*ORDER_LINE_COLUMNS)


_SHAPED = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {c} <> '0000-00-00'"
IMPOSSIBLE_DATES_SQL = (
    f"{_ORDER_LINES} WHERE {_SHAPED.format(c='purchased_at')} AND "
    f"{_SHAPED.format(c='delivered_at')} AND (try_strptime(purchased_at, '%Y-%m-%d') IS NULL "
    "OR try_strptime(delivered_at, '%Y-%m-%d') IS NULL)")

_SKEW_COLUMNS = [("order_items_raw", "product_id"), ("order_items_raw", "order_id"),
                 ("orders_raw", "customer_id"), ("payments_raw", "order_id")]


def profile_key_skew(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most frequent values of each join key, with their share of rows."""
    frames = []
    for t, c in _SKEW_COLUMNS:
        lines = landed_lines(spark, folder, t, [c], [])
        total = scalar(P.row_count(lines))
        top = P.top_values(lines, c, k)
        ranked = top.select(
            F.row_number().over(Window.orderBy(F.desc("row_count"), F.asc("key_value")))
            .alias("rank"), "key_value", "row_count",
            (F.col("row_count") / total).alias("share"))
        frames.append(_tag(ranked, table_name=t, column_name=c))
    return _union(frames).select("table_name", "column_name", "rank", "key_value",
                                 "row_count", "share")


KEY_SKEW_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"row_number() OVER (ORDER BY count(*) DESC, {c})::INT AS rank, {c} AS key_value, "
    f"count(*)::BIGINT AS row_count, count(*) / (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
    f" AS share FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL GROUP BY {c}) "
    f"WHERE rank <= 10" for t, c in _SKEW_COLUMNS)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values of every business column (HyperLogLog++)."""
    return _union([_tag(P.approx_distinct(read_table(spark, folder, t).select(*cols), cols),
                        table_name=t) for t, cols in RAW_TABLES.items()])


_QUANTILE_COLUMNS = [("order_items_raw", "price"), ("order_items_raw", "freight_value"),
                     ("payments_raw", "payment_value")]
QUANTILES = (0.5, 0.9, 0.99)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the money columns."""
    return _union([
        _tag(P.approx_quantiles(landed_lines(spark, folder, t, [c], []), c, QUANTILES),
             table_name=t, column_name=c) for t, c in _QUANTILE_COLUMNS])


def _long_findings(df: DataFrame, profile: str, table: str, column: str,
                   key: str | None, value: str | None, count: str | None = None) -> DataFrame:
    return df.select(
        F.lit(profile).alias("profile"), F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        (F.col(key) if key else F.lit(None)).cast("string").alias("record_key"),
        (F.col(value) if value else F.lit(None)).cast("string").alias("value"),
        (F.col(count) if count else F.lit(1)).cast("long").alias("row_count"))


def profile_staging_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The whole profiling pass over staged copies of the landed tables.

    The landed tables are ingested and staged once (each landed line once,
    with its row id), so the thirty profiles scan staging without
    deduplicating again.  The result holds every finding in one long table,
    one row per finding group: the profile that found it, the table and
    column, the record key or value found, and how many rows it covers.
    """
    store = RunStore(spark, label="profile")
    staged = stage_as_folder(store, ingest_all(spark, folder, store))
    return profile_folder(spark, staged)


def _row_tests(spark: SparkSession, folder: str) -> dict[str, list[P.RowTest]]:
    """The profiles that look at one row at a time, by table."""
    def amounts(table: str, column: str) -> list[P.RowTest]:
        most = scalar(P.amount_threshold(landed_lines(spark, folder, table, [column], []), column))
        return [P.RowTest("non_positive_amount", column, is_non_positive_amount(column), F.col(column)),
                P.RowTest("sigma_outlier", column, amount(column).cast("double") > most, F.col(column))]

    tests = {t: amounts(t, c) for t, c in _AMOUNT_COLUMNS}
    tests["order_items_raw"] += [
        P.RowTest("negative_freight", "freight_value", is_negative_amount("freight_value"),
                  F.col("freight_value")),
        P.RowTest("freight_ratio_outlier", "freight_value", P.is_ratio_outlier("freight_value", "price"),
                  F.col("freight_value"), F.col("order_id"), per="line")]
    for t, key, c, chars in _NAME_COLUMNS:
        tests.setdefault(t, []).append(P.RowTest(
            "pattern_violation", c, ~is_spaced_words(c, chars), F.col(c), F.col(key), per="pair"))
    both = F.concat_ws(" | ", *[F.coalesce(c, F.lit("")) for c in ORDER_DATES])
    tests["orders_raw"] = [
        P.RowTest("malformed_date", c, ~F.col(c).rlike(DATE_SHAPE), F.col(c)) for c in ORDER_DATES]
    tests["orders_raw"] += [
        P.RowTest(name, " / ".join(ORDER_DATES), fails, both, F.col("order_id"), per="line")
        for name, fails in [("date_out_of_range", P.is_out_of_range(ORDER_DATES)),
                            ("date_sequence", F.col("delivered_at") < F.col("purchased_at")),
                            ("blank_date", P.is_blank(ORDER_DATES)),
                            ("date_illegal_chars", P.has_illegal_characters(ORDER_DATES)),
                            ("date_with_time", P.has_time(ORDER_DATES)),
                            ("impossible_date", P.is_impossible(ORDER_DATES))]]
    return tests


def profile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All findings of profiles that look at one row at a time, with one scan per table."""
    return _union([
        _tag(P.row_findings(landed_lines(spark, folder, t, None, []), tests, LINE_ID), table_name=t)
        for t, tests in _row_tests(spark, folder).items()]).select(
        "profile", "table_name", "column_name", "record_key", "value", "row_count")


def profile_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile of this module over one folder, as one long table of findings."""
    parts = [
        _long_findings(profile_row_counts(spark, folder), "row_count", "*", "*",
                       "table_name", None, "row_count"),
        _long_findings(profile_null_counts(spark, folder).where("null_count > 0"),
                       "null_count", "*", "*", "table_name", "column_name", "null_count"),
    ]
    for t, k in _PRIMARY_KEYS.items():
        parts.append(_long_findings(
            P.duplicate_keys(landed_lines(spark, folder, t, [k], []), k),
            "duplicate_key", t, k, "key_value", "key_value", "row_count"))
    parts.append(profile_rows(spark, folder))
    variants = profile_spelling_variants(spark, folder).where(F.size("spellings") > 1)
    parts.append(variants.select(
        F.lit("spelling_variants").alias("profile"), "table_name", "column_name",
        F.col("folded").alias("record_key"), F.array_join("spellings", " | ").alias("value"),
        "row_count"))
    orphans = profile_orphan_references(spark, folder)
    parts.append(orphans.select(F.lit("orphan_reference").alias("profile"),
                                F.col("child_table").alias("table_name"),
                                F.col("child_column").alias("column_name"),
                                F.col("missing_value").alias("record_key"),
                                F.col("missing_value").alias("value"), "row_count"))
    parts.append(profile_key_skew(spark, folder).select(
        F.lit("key_skew").alias("profile"), "table_name", "column_name",
        F.col("key_value").alias("record_key"), F.col("rank").cast("string").alias("value"),
        "row_count"))
    return _union(parts)

