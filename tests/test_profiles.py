"""Column profiles equal those counted in plain Python."""

import collections
import math

from wardline.plans import quality
from wardline.sources.tables import HOSPITAL_TABLES, read_table


def _plain(rows, column):
    values = [r[column] for r in rows if r[column] is not None]
    # NaN differs from itself in Python, but is one value here.
    distinct = {"NaN" if isinstance(v, float) and math.isnan(v) else v for v in values}
    return len(rows), len(rows) - len(values), len(distinct)


def test_exact_profile_of_hospital_tables(spark, odd_dir):
    got = {(r.table_name, r.column_name): r for r in quality.column_statistics(spark, odd_dir).collect()}
    assert len(got) == sum(len(read_table(spark, odd_dir, t).columns) for t in HOSPITAL_TABLES)
    for table in HOSPITAL_TABLES:
        df = read_table(spark, odd_dir, table)
        rows = df.collect()
        for column, kind in df.dtypes:
            r = got[table, column]
            assert (r.row_count, r.null_count, r.distinct_count) == _plain(rows, column), (table, column)
            assert r.data_type == kind
            values = [x[column] for x in rows if x[column] is not None]
            assert (r.min_value is None) == (r.max_value is None) == (not values)
            if values and kind in ("string", "int", "bigint"):
                as_bytes = str.encode if kind == "string" else int
                assert (r.min_value, r.max_value) == tuple(str(f(values, key=as_bytes)) for f in (min, max))


def test_estimates_of_hospital_tables(spark, small_dir):
    for r in quality.approx_column_statistics(spark, small_dir).collect():
        rows = read_table(spark, small_dir, r.table_name).select(r.column_name).collect()
        n, nulls, distinct = _plain(rows, r.column_name)
        assert r.null_fraction == nulls / n
        assert r.approx_distinct == distinct if distinct < 100 else abs(r.approx_distinct - distinct) <= 0.05 * distinct


def test_signed_zeros_and_empty_tables(spark):
    df = spark.createDataFrame([(0.0, ""), (-0.0, None), (float("nan"), "x"), (float("nan"), "X"), (None, "x ")], "a double, b string")
    assert [r.distinct_count for r in quality.column_profile(df, "t").collect()] == [2, 4]
    assert [r.approx_distinct for r in quality.approx_column_profile(df, "t").collect()] == [2, 4]
    for r in quality.column_profile(df.limit(0), "t").collect():
        assert (r.row_count, r.null_count, r.distinct_count, r.min_value) == (0, 0, 0, None)
    assert [tuple(r)[2:] for r in quality.approx_column_profile(df.limit(0), "t").collect()] == [(0, 0.0), (0, 0.0)]


def test_schema_profile_counts_present_values(spark, small_dir):
    rows = read_table(spark, small_dir, "survey_demo").collect()
    got = quality.schema_profile(spark, small_dir).orderBy("position").collect()
    columns = read_table(spark, small_dir, "survey_demo").columns
    present = [sum(r[c] is not None and not math.isnan(r[c]) for r in rows) for c in columns]
    assert [tuple(r) for r in got] == [(i + 1, c, "double", n, len(rows)) for i, (c, n) in enumerate(zip(columns, present))]


def test_preview_shows_rows_of_the_table(spark, odd_dir):
    table = collections.Counter(map(tuple, read_table(spark, odd_dir, "patients").collect()))
    shown = quality.preview_rows(spark, odd_dir).collect()
    assert len(shown) == 10 and not collections.Counter(map(tuple, shown)) - table
