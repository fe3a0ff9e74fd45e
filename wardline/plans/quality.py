"""Key checks, column profiles, row-count matrices and quick looks at tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wardline.operators.keys import key_violations, orphan_references
from wardline.session import Workspace, configure
from wardline.sources.tables import HOSPITAL_TABLES, read_table, table_path

# Declared primary keys of the hospital tables that have one.
PRIMARY_KEYS = {"patients": "patient_id", "encounters": "encounter_id"}

# Declared references: (child table, child id, reference column, parent table, parent key).
REFERENCES = (
    ("encounters", "encounter_id", "patient_id", "patients", "patient_id"),
    ("diseases", "disease_id", "encounter_id", "encounters", "encounter_id"),
    ("medications", "medication_id", "encounter_id", "encounters", "encounter_id"),
)


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _digest(df: DataFrame, column: str, seed: int) -> Column:
    """64 bits that are equal for equal values; null for null.  Zero equals minus zero."""
    value = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        value = value + F.lit(0.0)
    return F.when(value.isNotNull(), F.xxhash64(F.lit(seed), value))


def _exact_distinct(df: DataFrame) -> dict[int, int]:
    """Distinct non-null values per column position.

    Values are compared by digests of 128 bits, so long texts are never
    shuffled, and repeats are dropped map-side.
    """
    cells = [
        F.struct(F.lit(i).alias("k"), _digest(df, c, 1).alias("a"), _digest(df, c, 2).alias("b"))
        for i, c in enumerate(df.columns)
    ]
    values = df.select(F.explode(F.array(*cells)).alias("e")).select("e.*").where(F.col("a").isNotNull())
    return {r["k"]: r["count"] for r in values.distinct().groupBy("k").count().collect()}


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Exact row, null and distinct counts and min/max (as text) of every column.

    One typed aggregation gives counts, minima and maxima; distinct counts
    come from the de-duplicated digests of all values.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.min(col).cast("string").alias(f"lo{i}"),
            F.max(col).cast("string").alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs).collect()[0]
    distinct = _exact_distinct(df)
    rows = stats["__rows"]
    data = [
        (
            table_name,
            c,
            _type_name(df, c),
            rows,
            rows - stats[f"n{i}"],
            distinct.get(i, 0),
            stats[f"lo{i}"],
            stats[f"hi{i}"],
        )
        for i, c in enumerate(df.columns)
    ]
    return df.sparkSession.createDataFrame(
        data,
        "table_name string, column_name string, data_type string, row_count bigint, null_count bigint, "
        "distinct_count bigint, min_value string, max_value string",
    )


# HyperLogLog sketch size for column profiles (2 ** 14 registers, about 0.8% error).
PROFILE_LG_K = 14


def approx_column_profile(df: DataFrame, table_name: str, lg_k: int = PROFILE_LG_K) -> DataFrame:
    """Estimated distinct counts and exact null fractions of every column, in one pass over the table.

    Every column has one HyperLogLog sketch.  Sketches merge map-side, so a task
    sends a few kilobytes per column.  While a sketch holds few values it lists
    them, so small counts are exact; larger ones are within a few percent.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(c)).alias(f"n{i}"), F.hll_sketch_estimate(F.hll_sketch_agg(_digest(df, c, 1), lg_k)).alias(f"d{i}")]
    stats = df.agg(*aggs).collect()[0]
    rows = stats["__rows"]
    data = [(table_name, c, stats[f"d{i}"] or 0, (rows - stats[f"n{i}"]) / rows if rows else 0.0) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(
        data, "table_name string, column_name string, approx_distinct bigint, null_fraction double"
    )


def schema_profile_of(df: DataFrame) -> DataFrame:
    """Position, name, type and present-value count of every column (NaN counts as missing)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            present = F.count(F.when(~F.isnan(col), F.lit(1)))
        else:
            present = F.count(col)
        aggs.append(present.alias(f"p{i}"))
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(_type_name(df, c)).alias("data_type"),
                F.col(f"p{i}").cast("bigint").alias("present"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return df.agg(*aggs).select(F.col("__rows").cast("bigint").alias("rows"), F.explode(entries).alias("e")).select(
        "e.position", "e.column_name", "e.data_type", "e.present", "rows"
    )


def row_count_matrix_of(
    spark: SparkSession,
    datasets: Sequence[tuple[str, str]],
    tables: Sequence[str] = HOSPITAL_TABLES,
    function_name: str = "row_count_matrix",
) -> DataFrame:
    """Row counts with tables as rows and labelled data sets as columns.

    Every table of every data set is registered in a catalog database and its
    statistics are collected with ``ANALYZE TABLE``; the counts come from those
    statistics.  A table missing from a data set gives null.  The matrix is
    also published as the SQL table function ``function_name()``.
    """
    configure(spark)
    ws = Workspace.fresh(spark, "counts")
    counts = []
    for label, folder in datasets:
        for name in tables:
            path = table_path(folder, name)
            try:
                spark.read.parquet(path).schema
            except Exception:
                counts.append((name, label, None))
                continue
            t = ws.table(f"{label}__{name}")
            spark.sql(f"CREATE TABLE {t} USING parquet LOCATION '{path}'")
            spark.sql(f"ANALYZE TABLE {t} COMPUTE STATISTICS")
            stats = spark.sql(f"DESCRIBE TABLE EXTENDED {t}").where(F.col("col_name") == "Statistics").collect()
            rows = int(stats[0]["data_type"].split(",")[1].strip().split()[0]) if stats else spark.table(t).count()
            counts.append((name, label, rows))
    long_form = spark.createDataFrame(counts, "table_name string, label string, rows bigint")
    labels = [label for label, _ in datasets]
    matrix = (
        long_form.groupBy("table_name")
        .pivot("label", labels)
        .agg(F.first("rows"))
        .select("table_name", *[F.col(f"`{lb}`").cast("bigint").alias(lb) for lb in labels])
        .orderBy("table_name")
    )
    view = f"{function_name}_data"
    matrix.createOrReplaceTempView(view)
    columns = ", ".join(["table_name STRING"] + [f"{lb} BIGINT" for lb in labels])
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}() RETURNS TABLE ({columns}) RETURN SELECT * FROM {view}")
    return spark.sql(f"SELECT * FROM {function_name}() ORDER BY table_name")


# --- jobs ------------------------------------------------------------------------


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and repeated primary keys of patients and encounters."""
    configure(spark)
    return _union_all(
        [key_violations(read_table(spark, source_dir, t), k, t) for t, k in PRIMARY_KEYS.items()]
    )


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose non-null reference finds no parent."""
    configure(spark)
    return _union_all(
        [
            orphan_references(
                read_table(spark, source_dir, child), child, child_key, ref, read_table(spark, source_dir, parent), pkey
            )
            for child, child_key, ref, parent, pkey in REFERENCES
        ]
    )


def column_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact per-column profile of the eight hospital tables."""
    configure(spark)
    return _union_all([column_profile(read_table(spark, source_dir, t), t) for t in HOSPITAL_TABLES])


def approx_column_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct counts and exact null fractions of the hospital tables."""
    configure(spark)
    return _union_all([approx_column_profile(read_table(spark, source_dir, t), t) for t in HOSPITAL_TABLES])


def schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the decoded survey table (NaN counted as missing)."""
    configure(spark)
    return schema_profile_of(read_table(spark, source_dir, "survey_demo"))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ten patients rows; the limit stops the scan early."""
    configure(spark)
    return read_table(spark, source_dir, "patients").limit(10)


KEY_VIOLATIONS_SQL = """
SELECT 'patients' AS table_name, CAST(k AS VARCHAR) AS key_value, CAST(row_count AS BIGINT) AS row_count,
       CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CASE WHEN k IS NULL THEN 'null' ELSE 'duplicate' END AS problem
FROM (SELECT patient_id AS k, sum(c) AS row_count, count(*) AS distinct_rows
      FROM (SELECT *, count(*) AS c FROM patients GROUP BY ALL) GROUP BY patient_id)
WHERE k IS NULL OR row_count >= 2
UNION ALL
SELECT 'encounters', CAST(k AS VARCHAR), CAST(row_count AS BIGINT), CAST(distinct_rows AS BIGINT),
       CASE WHEN k IS NULL THEN 'null' ELSE 'duplicate' END
FROM (SELECT encounter_id AS k, sum(c) AS row_count, count(*) AS distinct_rows
      FROM (SELECT *, count(*) AS c FROM encounters GROUP BY ALL) GROUP BY encounter_id)
WHERE k IS NULL OR row_count >= 2
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'encounters' AS child_table, encounter_id AS child_key, patient_id AS ref_value, CAST(count(*) AS BIGINT) AS rows
FROM encounters e WHERE patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id)
GROUP BY ALL
UNION ALL
SELECT 'diseases', disease_id, encounter_id, CAST(count(*) AS BIGINT)
FROM diseases d WHERE encounter_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = d.encounter_id)
GROUP BY ALL
UNION ALL
SELECT 'medications', medication_id, encounter_id, CAST(count(*) AS BIGINT)
FROM medications m WHERE encounter_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = m.encounter_id)
GROUP BY ALL
"""
