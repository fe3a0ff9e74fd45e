"""Matched comparison of patients with a disease and patients without it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.sequence import sequential_ids
from wardline.operators.skew import join_grouped
from wardline.plans.current import CURRENT_ENCOUNTERS_SQL, CURRENT_PATIENTS_SQL, current_encounters, current_patients
from wardline.plans.stays import RULED_OUT, of_known_people
from wardline.session import Workspace
from wardline.sources.tables import read_table

STUDIED_DISEASE = 5
# What a case and its control have in common.
ALIKE = ["gender", "birth_decade", "encounters"]


def matched_pairs(patients: DataFrame, visits: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Pair each case with a control of the same gender, birth decade and number of encounters.

    ``patients`` and ``visits`` (encounter_id, patient_id) hold one row per
    patient and encounter; ``diagnosed`` (patient_id, index_time) lists the cases.
    Cases and controls alike are paired in order of birth_date, then patient_id, until
    either runs out.  Returns case_id, control_id and index_time.  Patients without
    a gender, a birth date or an encounter take no part.

    All members are numbered by one distributed sort, so a group that holds most of
    the patients is still sorted and paired by many tasks.
    """
    seen = visits.groupBy("patient_id").agg(F.count(F.lit(1)).alias("encounters"))
    members = (
        patients.where("gender IS NOT NULL AND birth_date IS NOT NULL")
        .join(seen, "patient_id")
        .join(diagnosed, "patient_id", "left")
        .select(
            "gender",
            F.floor(F.year("birth_date") / 10).alias("birth_decade"),
            "encounters",
            F.col("index_time").isNotNull().alias("is_case"),
            "birth_date",
            "patient_id",
            "index_time",
        )
    )
    side = [*ALIKE, "is_case"]
    numbered = sequential_ids(members, [F.col(c) for c in (*side, "birth_date", "patient_id")])
    firsts = numbered.groupBy(*side).agg(F.min("row_id").alias("first_id"))
    placed = join_grouped(numbered, firsts, side).withColumn("place", F.col("row_id") - F.col("first_id"))
    cases = placed.where("is_case").select(*ALIKE, "place", F.col("patient_id").alias("case_id"), "index_time")
    controls = placed.where("NOT is_case").select(*ALIKE, "place", F.col("patient_id").alias("control_id"))
    return cases.join(controls, [*ALIKE, "place"]).select("case_id", "control_id", "index_time")


def exposures_of_pairs(pairs: DataFrame, visits: DataFrame, medications: DataFrame) -> DataFrame:
    """Per medication type, the pairs whose case, control or both had an order of it before the index time.

    Only a patient's first order of each type matters, so orders are reduced to
    those before they meet the pairs.  ``odds_ratio`` is null where no control alone
    was exposed.
    """
    members = pairs.select(
        F.col("case_id").alias("pair"),
        "index_time",
        F.explode(F.array(F.struct(F.col("case_id").alias("patient_id"), F.lit(True).alias("is_case")),
                          F.struct(F.col("control_id").alias("patient_id"), F.lit(False).alias("is_case")))).alias("m"),
    ).select("pair", "index_time", "m.*")
    of_members = visits.join(members.select("patient_id"), "patient_id", "left_semi")
    first_orders = (
        join_grouped(medications.select("encounter_id", "medication_type_id", "ordered_at"), of_members, ["encounter_id"])
        .groupBy("patient_id", "medication_type_id")
        .agg(F.min("ordered_at").alias("first_order"))
    )
    exposed = (
        members.join(first_orders, "patient_id")
        .where(F.col("first_order") < F.col("index_time"))
        .groupBy("medication_type_id", "pair")
        .agg(F.bool_or("is_case").alias("case"), F.bool_or(~F.col("is_case")).alias("control"))
    )
    counts = exposed.groupBy("medication_type_id").agg(
        F.count_if(F.col("case") & F.col("control")).alias("both"),
        F.count_if(F.col("case") & ~F.col("control")).alias("case_only"),
        F.count_if(~F.col("case") & F.col("control")).alias("control_only"),
    )
    total = pairs.agg(F.count(F.lit(1)).alias("pairs"))  # one row
    return counts.join(F.broadcast(total)).select(
        "medication_type_id", "pairs", "both", "case_only", "control_only",
        F.try_divide("case_only", "control_only").cast("double").alias("odds_ratio"),
    )


def case_control_study(spark: SparkSession, source_dir: str, disease_type_id: int = STUDIED_DISEASE) -> DataFrame:
    """Medications that patients with a disease had received before its diagnosis, against matched patients without it."""
    ws = Workspace.fresh(spark, "study")
    current = of_known_people(current_encounters(read_table(spark, source_dir, "encounters")))
    # Stored, as the visits are read for the cases, the matching and the orders.
    current.select("encounter_id", "patient_id").write.saveAsTable(ws.table("visits"))
    visits = spark.table(ws.table("visits"))
    found = read_table(spark, source_dir, "diseases").where(
        (F.col("disease_type_id") == disease_type_id) & (F.col("status") != RULED_OUT)
    )
    diagnosed = found.join(visits, "encounter_id").groupBy("patient_id").agg(F.min("recorded_at").alias("index_time"))
    pairs = matched_pairs(current_patients(read_table(spark, source_dir, "patients")), visits, diagnosed).checkpoint()
    return exposures_of_pairs(pairs, visits, read_table(spark, source_dir, "medications"))


CASE_CONTROL_SQL = f"""
WITH e AS ({CURRENT_ENCOUNTERS_SQL}),
     p AS ({CURRENT_PATIENTS_SQL}),
     n AS (SELECT patient_id, count(*) AS visits FROM e WHERE patient_id <> 99999999 GROUP BY ALL),
     c AS (SELECT patient_id, min(recorded_at) AS found_at FROM diseases JOIN e USING (encounter_id)
           WHERE disease_type_id = {STUDIED_DISEASE} AND status <> 'ruled out' GROUP BY ALL),
     m AS (SELECT patient_id, found_at, gender, year(birth_date) // 10 AS decade, visits,
                  row_number() OVER (PARTITION BY found_at IS NULL, gender, year(birth_date) // 10, visits
                                     ORDER BY birth_date, patient_id) AS place
           FROM p JOIN n USING (patient_id) LEFT JOIN c USING (patient_id)
           WHERE gender IS NOT NULL AND birth_date IS NOT NULL),
     pairs AS (SELECT a.patient_id AS case_id, b.patient_id AS control_id, a.found_at
               FROM m a JOIN m b USING (gender, decade, visits, place) WHERE a.found_at IS NOT NULL AND b.found_at IS NULL),
     o AS (SELECT patient_id, medication_type_id, ordered_at FROM medications JOIN e USING (encounter_id)),
     x AS (SELECT medication_type_id AS t, case_id, TRUE AS is_case FROM pairs JOIN o ON patient_id = case_id AND ordered_at < found_at
           UNION SELECT medication_type_id, case_id, FALSE FROM pairs JOIN o ON patient_id = control_id AND ordered_at < found_at),
     y AS (SELECT t, case_id, bool_or(is_case) AS a, bool_or(NOT is_case) AS b FROM x GROUP BY ALL)
SELECT t AS medication_type_id, (SELECT count(*) FROM pairs) AS pairs, count(*) FILTER (a AND b) AS both,
       count(*) FILTER (a AND NOT b) AS case_only, count(*) FILTER (b AND NOT a) AS control_only,
       count(*) FILTER (a AND NOT b) / nullif(count(*) FILTER (b AND NOT a), 0) AS odds_ratio
FROM y GROUP BY t
"""
