"""Watching diseases, admissions and lengths of stay over time and between departments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.skew import broadcast_if_small
from wardline.plans.current import current_encounters
from wardline.plans.stays import RULED_OUT
from wardline.session import configure, shared_dir
from wardline.sources.tables import read_table

# Days between a date and its baseline, and days in the baseline.
BASELINE_GAP, BASELINE_DAYS = 2, 7
# Standard deviations above the baseline that call for an alert, and the least that one is taken as.
ALERT_SCORE, LEAST_DEVIATION = 3.0, 0.5
# When the admissions of the latest months are estimated, and the last of those months.
NOWCAST_TIME, NOWCAST_MONTH = dt.datetime(2019, 7, 1), dt.date(2019, 6, 1)


def daily_cases(diseases: DataFrame, types: DataFrame) -> DataFrame:
    """Distinct diagnoses that weren't ruled out, for every category and date of the recorded period, zeros included."""
    confirmed = diseases.where(F.col("status") != RULED_OUT).select("disease_id", "disease_type_id", F.to_date("recorded_at").alias("date"))
    counted = confirmed.join(broadcast_if_small(types.select("disease_type_id", "category")), "disease_type_id")
    counted = counted.groupBy("category", "date").agg(F.count_distinct("disease_id").alias("cases"))
    period = diseases.agg(F.to_date(F.min("recorded_at")).alias("a"), F.to_date(F.max("recorded_at")).alias("b")).where("a IS NOT NULL")
    dates = period.select(F.explode(F.sequence("a", "b")).alias("date"))
    # One row per category and day: as many as the report has.
    grid = types.select("category").distinct().crossJoin(F.broadcast(dates))
    return grid.join(counted, ["category", "date"], "left").withColumn("cases", F.coalesce("cases", F.lit(0)))


def outbreaks(cases: DataFrame) -> DataFrame:
    """Compare each day's cases with those of a week that ended shortly before.

    The days just before are left out of the baseline, so that a growing outbreak
    doesn't hide itself.
    """
    last = BASELINE_GAP + 1
    first = BASELINE_GAP + BASELINE_DAYS
    ordered = Window.partitionBy("category").orderBy("date")
    baseline = ordered.rowsBetween(-first, -last)
    rows = cases.select(
        "category",
        "date",
        "cases",
        F.avg("cases").over(baseline).alias("baseline_mean"),
        F.stddev_samp("cases").over(baseline).alias("baseline_sd"),
        F.lag("date", first).over(ordered).alias("__first"),
    ).where(F.col("__first").isNotNull())
    score = (F.col("cases") - F.col("baseline_mean")) / F.greatest("baseline_sd", F.lit(LEAST_DEVIATION))
    return rows.drop("__first").withColumn("score", F.round(score, 4)).withColumn("alert", F.col("score") > ALERT_SCORE)


def _months(moment: str) -> Column:
    """Calendar months since year 0."""
    return F.year(moment) * 12 + F.month(moment) - 1


def nowcast(encounters: DataFrame, as_of: dt.datetime, last_month: dt.date) -> DataFrame:
    """Admissions known per month at ``as_of``, and how many to expect once late records are in.

    Earlier months tell by which factor a month's records grow from one month of
    delay to the next; a young month is multiplied by the factors still ahead.
    """
    shared_dir(encounters.sparkSession)
    first = encounters.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(F.min(F.struct("loaded_at", "admit_date")).alias("r"))
    first = first.select("r.*").where("admit_date IS NOT NULL")
    rows = first.select(
        _months("admit_date").alias("month"),
        F.greatest(F.lit(0), _months("loaded_at") - _months("admit_date")).alias("delay"),
        (F.col("loaded_at") < F.lit(str(as_of)).cast("timestamp_ntz")).alias("known"),
    )
    # A few rows for each month and delay; all that follows works on these.
    counts = rows.groupBy("month", "delay").agg(F.count_if("known").alias("known"), F.count(F.lit(1)).alias("n")).checkpoint()
    last = last_month.year * 12 + last_month.month - 1
    age = F.lit(last) - F.col("month")
    # A month aged a shows what delays up to a bring; each step d to d + 1 is seen by months aged d + 1 or more.
    known = counts.where((F.col("known") > 0) & (age >= 0)).select("month", age.alias("age"), "delay", "known")
    steps = known.where("age >= 1").withColumn("d", F.explode(F.expr("sequence(greatest(delay - 1, 0), age - 1)")))
    factors = steps.groupBy("d").agg(F.sum("known").alias("later"), F.sum(F.when(F.col("delay") <= F.col("d"), F.col("known"))).alias("sooner"))
    factors = factors.select("d", F.when(F.col("sooner") > 0, F.col("later") / F.col("sooner")).otherwise(1.0).alias("factor"))
    monthly = known.groupBy("month", "age").agg(F.sum("known").alias("known"))
    ahead = monthly.join(F.broadcast(factors), F.col("d") >= F.col("age"), "left").groupBy("month").agg(F.product(F.coalesce("factor", F.lit(1.0))).alias("growth"))
    arrived = counts.groupBy("month").agg(F.sum("n").alias("arrived"))
    month = F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    joined = monthly.join(ahead, "month").join(arrived, "month")
    return joined.select(month.alias("admit_month"), "known", (F.col("known") * F.col("growth")).alias("expected"), "arrived")


def stay_lengths(encounters: DataFrame, diseases: DataFrame, types: DataFrame) -> DataFrame:
    """Mean length of stay per department beside what its patients' ages and main diagnoses lead to expect.

    ``encounters`` has one row per encounter.  A stay is expected to last as long as
    the mean of all stays with the same main category and ten-year age band.
    """
    stays = encounters.where(F.col("discharge_date") >= F.col("admit_date"))
    hours = F.timestamp_diff("MICROSECOND", F.col("admit_date"), F.col("discharge_date")) / 3.6e9
    main = diseases.where("seq = 1").groupBy("encounter_id").agg(F.min(F.struct("disease_id", "disease_type_id"))["disease_type_id"].alias("disease_type_id"))
    stays = stays.select("encounter_id", "department_id", F.floor(F.col("age") / 10).alias("band"), hours.alias("hours"))
    stays = stays.join(main, "encounter_id", "left").join(broadcast_if_small(types.select("disease_type_id", "category")), "disease_type_id", "left")
    # Sums by department and group are few and serve both means.
    parts = stays.groupBy("department_id", "category", "band").agg(F.count(F.lit(1)).alias("n"), F.sum("hours").alias("hours"))
    group = Window.partitionBy("category", "band")
    expected = F.sum("hours").over(group) / F.sum("n").over(group) * F.col("n")
    sums = parts.withColumn("expected", expected).groupBy("department_id").agg(F.sum("n").alias("stays"), F.sum("hours").alias("h"), F.sum("expected").alias("e"))
    return sums.select(
        "department_id",
        "stays",
        (F.col("h") / F.col("stays")).alias("mean_hours"),
        (F.col("e") / F.col("stays")).alias("expected_hours"),
        F.when(F.col("e") != 0, F.col("h") / F.col("e")).alias("ratio"),
    )


# --- jobs ------------------------------------------------------------------------


def outbreak_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a disease category was diagnosed far more often than shortly before."""
    configure(spark)
    return outbreaks(daily_cases(read_table(spark, source_dir, "diseases"), read_table(spark, source_dir, "disease_types")))


def admission_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly admissions as known in July 2019, and as expected once late records arrive."""
    configure(spark)
    return nowcast(read_table(spark, source_dir, "encounters"), NOWCAST_TIME, NOWCAST_MONTH)


def adjusted_stay_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lengths of stay per department, beside those expected for its patients."""
    configure(spark)
    encounters = current_encounters(read_table(spark, source_dir, "encounters"))
    return stay_lengths(encounters, read_table(spark, source_dir, "diseases"), read_table(spark, source_dir, "disease_types"))


OUTBREAKS_SQL = """
WITH period AS (SELECT min(recorded_at)::DATE AS a, max(recorded_at)::DATE AS b FROM diseases),
grid AS (SELECT category, d::DATE AS date FROM (SELECT DISTINCT category FROM disease_types),
         (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY)) AS d FROM period)),
counts AS (SELECT category, recorded_at::DATE AS date, count(DISTINCT disease_id) AS n
           FROM diseases JOIN disease_types USING (disease_type_id) WHERE status <> 'ruled out' GROUP BY ALL),
days AS (SELECT category, date, coalesce(n, 0) AS cases FROM grid LEFT JOIN counts USING (category, date)),
base AS (SELECT d.category, d.date, d.cases, avg(b.cases) AS m, stddev_samp(b.cases) AS s
         FROM days d JOIN days b ON b.category = d.category AND b.date BETWEEN d.date - 9 AND d.date - 3
         WHERE d.date >= (SELECT a + 9 FROM period) GROUP BY ALL),
scored AS (SELECT *, round((cases - m) / greatest(s, 0.5), 4) AS score FROM base)
SELECT category, date, cases, m, s, score, score > 3 FROM scored
"""

NOWCAST_SQL = """
WITH e AS (SELECT encounter_id, arg_min(admit_date, loaded_at) FILTER (admit_date IS NOT NULL) AS a, min(loaded_at) AS l,
                  bool_or(admit_date IS NULL AND loaded_at = l0) AS unknown
           FROM (SELECT *, min(loaded_at) OVER (PARTITION BY encounter_id) AS l0 FROM encounters) GROUP BY encounter_id),
r AS (SELECT date_trunc('month', a)::DATE AS m, greatest(0, date_diff('month', a, l)) AS d, l < TIMESTAMP '2019-07-01' AS k FROM e WHERE NOT unknown),
ages AS (SELECT m, date_diff('month', m, DATE '2019-06-01') AS age, count(*) FILTER (k) AS known, count(*) AS arrived FROM r GROUP BY m),
steps AS (SELECT unnest(generate_series(0, (SELECT max(age) FROM ages WHERE known > 0))) AS d),
factors AS (SELECT s.d, sum(CASE WHEN r.d <= s.d + 1 THEN 1 ELSE 0 END) AS later, sum(CASE WHEN r.d <= s.d THEN 1 ELSE 0 END) AS sooner
            FROM steps s JOIN ages ON age >= s.d + 1 JOIN r ON r.m = ages.m AND r.k GROUP BY s.d)
SELECT m, known, known * coalesce((SELECT product(CASE WHEN sooner > 0 THEN later / sooner ELSE 1 END) FROM factors WHERE d >= age), 1), arrived
FROM ages WHERE known > 0 AND age >= 0
"""

STAY_LENGTHS_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY loaded_at DESC) AS n FROM encounters WHERE encounter_id IS NOT NULL),
main AS (SELECT encounter_id, min(disease_id) AS disease_id FROM diseases WHERE seq = 1 GROUP BY encounter_id),
typed AS (SELECT DISTINCT m.encounter_id, category FROM main m JOIN diseases USING (disease_id) LEFT JOIN disease_types USING (disease_type_id)),
s AS (SELECT department_id, category, age // 10 AS band, date_diff('microsecond', admit_date, discharge_date) / 3.6e9 AS h
      FROM e LEFT JOIN typed USING (encounter_id) WHERE n = 1 AND discharge_date >= admit_date),
x AS (SELECT *, avg(h) OVER (PARTITION BY category, band) AS expected FROM s)
SELECT department_id, count(*), avg(h), avg(expected), CASE WHEN sum(expected) <> 0 THEN sum(h) / sum(expected) END FROM x GROUP BY department_id
"""
