"""Reports on hospital stays: readmissions, midnight census, diseases that occur together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.current import CURRENT_ENCOUNTERS_SQL, current_encounters
from wardline.session import configure
from wardline.sources.tables import read_table

# The registration placeholder that unidentified patients share; not one person.
PLACEHOLDER_PATIENT = 99999999
READMISSION_DAYS = 30
RULED_OUT = "ruled out"


def of_known_people(encounters: DataFrame) -> DataFrame:
    """Encounters with a patient_id that stands for one person."""
    return encounters.where(F.col("patient_id") != F.lit(PLACEHOLDER_PATIENT))


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def stays_and_returns(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Completed stays with ``readmitted``: whether the patient was admitted again within ``days`` of the discharge.

    ``encounters`` holds one row per encounter.  Time is cut into periods of
    ``days``.  An admission within ``days`` after a discharge lies in the
    discharge's period, where the latest admission tells, or in the next one,
    where the earliest does.  So stays meet two times per patient and period
    instead of all of the patient's encounters.
    """
    span = days * 24 * 3600 * 1_000_000
    people = of_known_people(encounters)
    admitted = people.where(F.col("admit_date").isNotNull()).select("patient_id", _micros(F.col("admit_date")).alias("at"))
    period = F.floor(F.col("at") / F.lit(span))
    nothing = F.lit(None).cast("bigint")
    again = (
        admitted.select(
            "patient_id",
            F.explode(
                F.array(
                    F.struct(period.alias("period"), F.col("at").alias("same"), nothing.alias("next")),
                    F.struct((period - 1).alias("period"), nothing.alias("same"), F.col("at").alias("next")),
                )
            ).alias("a"),
        )
        .groupBy("patient_id", "a.period")
        .agg(F.max("a.same").alias("latest_same"), F.min("a.next").alias("earliest_next"))
    )
    left = _micros(F.col("discharge_date"))
    stays = people.where(F.col("discharge_date") >= F.col("admit_date")).select(
        "*", left.alias("left_at"), F.floor(left / F.lit(span)).alias("period")
    )
    came_back = (F.col("latest_same") > F.col("left_at")) | (F.col("earliest_next") <= F.col("left_at") + F.lit(span))
    return stays.join(again, ["patient_id", "period"], "left").select(
        *encounters.columns, F.coalesce(came_back, F.lit(False)).alias("readmitted")
    )


def readmissions(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per department and year of discharge: stays, and how many the patient was admitted again after."""
    counted = (
        stays_and_returns(encounters, days)
        .groupBy("department_id", F.year("discharge_date").alias("discharge_year"))
        .agg(F.count(F.lit(1)).alias("stays"), F.count_if("readmitted").alias("readmitted"))
    )
    return counted.select("*", (F.col("readmitted") / F.col("stays")).alias("rate"))


def midnight_census(encounters: DataFrame) -> DataFrame:
    """Encounters present in each department at 00:00 of every date with at least one.

    Arrivals and departures are counted per department and date; their running
    balance, one row per date of change, is then spread over the dates up to
    the next change.  No stay is expanded into its days.
    """

    def next_midnight(ts: Column) -> Column:
        day = F.to_date(ts)
        return F.when(ts > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)

    nights = encounters.select(
        "department_id", next_midnight(F.col("admit_date")).alias("first"), next_midnight(F.col("discharge_date")).alias("gone")
    ).where(F.col("first") < F.col("gone"))
    changes = (
        nights.select(
            "department_id",
            F.explode(
                F.array(
                    F.struct(F.col("first").alias("date"), F.lit(1).alias("by")),
                    F.struct(F.col("gone").alias("date"), F.lit(-1).alias("by")),
                )
            ).alias("c"),
        )
        .groupBy("department_id", "c.date")
        .agg(F.sum("c.by").alias("by"))
    )
    # One row per department and date of change, however many encounters there are.
    running = changes.selectExpr(
        "department_id",
        "date",
        "sum(by) OVER (PARTITION BY department_id ORDER BY date) AS present",
        "lead(date) OVER (PARTITION BY department_id ORDER BY date) AS until",
    ).where(F.col("present") > 0)
    return running.select(
        "department_id", F.explode(F.sequence("date", F.date_sub("until", 1))).alias("census_date"), "present"
    )


def disease_pairs(diseases: DataFrame, encounters: DataFrame) -> DataFrame:
    """Disease types found together in the same patients, and how far beyond chance.

    ``encounters`` holds one row per encounter.  Patients are first grouped by
    their set of types (no longer than the list of types), so pairs are made
    once for each set that occurs and weighted by its patients.
    """
    found = diseases.where(F.col("disease_type_id").isNotNull() & (F.col("status") != F.lit(RULED_OUT)))
    of_patient = found.select("encounter_id", "disease_type_id").join(
        of_known_people(encounters).select("encounter_id", "patient_id"), "encounter_id"
    )
    sets = (
        of_patient.groupBy("patient_id")
        .agg(F.array_sort(F.collect_set("disease_type_id")).alias("types"))
        .groupBy("types")
        .agg(F.count(F.lit(1)).alias("patients"))
    )
    per_type = sets.select(F.explode("types").alias("type"), "patients").groupBy("type").agg(F.sum("patients").alias("n"))
    first = sets.select("patients", "types", F.posexplode("types").alias("pos", "disease_type_a"))
    pairs = (
        first.select(
            "patients", "disease_type_a", F.explode(F.expr("slice(types, pos + 2, size(types))")).alias("disease_type_b")
        )
        .groupBy("disease_type_a", "disease_type_b")
        .agg(F.sum("patients").alias("patients_both"))
    )
    everyone = sets.agg(F.sum("patients").alias("everyone"))  # one row
    return (
        pairs.join(per_type.select(F.col("type").alias("disease_type_a"), F.col("n").alias("patients_a")), "disease_type_a")
        .join(per_type.select(F.col("type").alias("disease_type_b"), F.col("n").alias("patients_b")), "disease_type_b")
        .join(F.broadcast(everyone))
        .select(
            "disease_type_a",
            "disease_type_b",
            "patients_both",
            "patients_a",
            "patients_b",
            (
                F.col("patients_both").cast("double") * F.col("everyone")
                / (F.col("patients_a").cast("double") * F.col("patients_b"))
            ).alias("lift"),
        )
    )


# --- jobs ------------------------------------------------------------------------


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return current_encounters(read_table(spark, source_dir, "encounters"))


def readmission_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of stays followed by another admission of the patient within 30 days."""
    return readmissions(_current(spark, source_dir))


def daily_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters present in each department at every midnight."""
    return midnight_census(_current(spark, source_dir))


def comorbidity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disease types that occur together in the same patients, with their lift."""
    return disease_pairs(read_table(spark, source_dir, "diseases"), _current(spark, source_dir))


READMISSION_RATES_SQL = f"""
WITH e AS ({CURRENT_ENCOUNTERS_SQL}),
     p AS (SELECT * FROM e WHERE patient_id <> 99999999),
     s AS (SELECT department_id, CAST(year(discharge_date) AS INTEGER) AS discharge_year,
                  EXISTS (SELECT 1 FROM p n WHERE n.patient_id = p.patient_id AND n.admit_date > p.discharge_date
                          AND n.admit_date <= p.discharge_date + INTERVAL 720 HOUR) AS back
           FROM p WHERE discharge_date >= admit_date)
SELECT department_id, discharge_year, count(*) AS stays, count(*) FILTER (back) AS readmitted,
       count(*) FILTER (back) / count(*) AS rate
FROM s GROUP BY ALL
"""

DAILY_CENSUS_SQL = f"""
WITH e AS ({CURRENT_ENCOUNTERS_SQL}),
     days AS (SELECT unnest(generate_series((SELECT min(admit_date)::DATE FROM e)::TIMESTAMP,
                                            (SELECT max(discharge_date)::DATE FROM e)::TIMESTAMP, INTERVAL 1 DAY)) AS d)
SELECT department_id, d::DATE AS census_date, count(*) AS present
FROM e JOIN days ON admit_date <= d AND discharge_date > d GROUP BY ALL
"""

COMORBIDITY_PAIRS_SQL = f"""
WITH e AS ({CURRENT_ENCOUNTERS_SQL}),
     t AS (SELECT DISTINCT patient_id, disease_type_id AS t FROM diseases JOIN e USING (encounter_id)
           WHERE status <> 'ruled out' AND disease_type_id IS NOT NULL AND patient_id <> 99999999),
     c AS (SELECT t, count(*) AS n FROM t GROUP BY t),
     b AS (SELECT x.t AS a, y.t AS b, count(*) AS n FROM t x JOIN t y ON x.patient_id = y.patient_id AND x.t < y.t GROUP BY ALL)
SELECT b.a, b.b, b.n, ca.n, cb.n,
       b.n::DOUBLE * (SELECT count(DISTINCT patient_id) FROM t) / (ca.n::DOUBLE * cb.n)
FROM b JOIN c ca ON ca.t = b.a JOIN c cb ON cb.t = b.b
"""
