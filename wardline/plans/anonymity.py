"""Patient records for outside researchers, in which nobody stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.skew import join_grouped
from wardline.plans.current import CURRENT_ENCOUNTERS_SQL, CURRENT_PATIENTS_SQL, current_encounters, current_patients
from wardline.plans.stays import RULED_OUT, of_known_people
from wardline.session import configure
from wardline.sources.tables import read_table

# Patients who must agree in all that is told about who they are.
GROUP_SIZE = 10
AREA_PREFIX = 3


def _decade(year: Column) -> Column:
    return (F.floor(year / 10) * 10).cast("int")


def release_levels(patients: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """How precisely each kind of patient can be described so that ``size`` patients share the description.

    ``patients`` has a column ``kind``, a struct of gender, race, birth_year and zip_code.
    Returns kind, birth_from, birth_to and area for the kinds that are released: at
    the first of three levels (year and zip code, decade and its first
    characters, decade alone) where ``size`` patients not released before agree.  Nulls are
    equal to each other.  Kinds are counted once; the later levels add up those counts.
    """
    year, zip_code = F.col("kind.birth_year"), F.col("kind.zip_code")
    decade, nowhere = _decade(year), F.lit(None).cast("string")
    levels = [(year, year, zip_code), (decade, decade + 9, F.substring(zip_code, 1, AREA_PREFIX)), (decade, decade + 9, nowhere)]
    told = [
        F.struct(F.col("kind.gender"), F.col("kind.race"), first.alias("birth_from"), last.alias("birth_to"), area.alias("area"))
        for first, last, area in levels
    ]
    kinds = patients.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    kinds = kinds.withColumn("told", F.when(F.col("n") >= size, told[0]))
    for description in told[1:]:
        waiting = kinds.where("told IS NULL").groupBy(description.alias("wider")).agg(F.sum("n").alias("together"))
        large = waiting.where(F.col("together") >= size).select("wider", F.lit(True).alias("enough"))
        kinds = (
            join_grouped(kinds.withColumn("wider", F.when(F.col("told").isNull(), description)), large, ["wider"], "left")
            .withColumn("told", F.coalesce("told", F.when(F.col("enough"), F.col("wider"))))
            .select("kind", "n", "told")
        )
    return kinds.where("told IS NOT NULL").select("kind", "told.birth_from", "told.birth_to", "told.area")


def anonymous_records(patients: DataFrame, diagnoses: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """One row without ids per released patient, with the sorted categories of their diseases.

    ``patients`` holds one row per patient; ``diagnoses`` (patient_id, category) may repeat
    rows.  See :func:`release_levels` for who is released and how.
    """
    people = patients.select(
        "patient_id", F.struct("gender", "race", F.year("birth_date").alias("birth_year"), "zip_code").alias("kind")
    )
    categories = diagnoses.groupBy("patient_id").agg(F.array_sort(F.collect_set("category")).alias("diagnoses"))
    released = join_grouped(people, release_levels(people, size), ["kind"]).join(categories, "patient_id", "left")
    return released.select(
        "kind.gender", "kind.race", "birth_from", "birth_to", "area",
        F.coalesce("diagnoses", F.array().cast("array<string>")).alias("diagnoses"),
    )


def anonymous_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with their disease categories, described so that at least ten share each description."""
    configure(spark)
    patients = of_known_people(current_patients(read_table(spark, source_dir, "patients")))
    visits = of_known_people(current_encounters(read_table(spark, source_dir, "encounters"))).select("encounter_id", "patient_id")
    diseases = read_table(spark, source_dir, "diseases").where(F.col("status") != RULED_OUT)
    types = read_table(spark, source_dir, "disease_types").select("disease_type_id", "category")
    found = diseases.select("encounter_id", "disease_type_id").join(types, "disease_type_id").select("encounter_id", "category")
    return anonymous_records(patients, join_grouped(found, visits, ["encounter_id"]))


ANONYMOUS_RECORDS_SQL = f"""
WITH e AS ({CURRENT_ENCOUNTERS_SQL}),
     p AS (SELECT patient_id, gender, race, year(birth_date) AS y, year(birth_date) // 10 * 10 AS decade, zip_code, zip_code[:3] AS zip3
           FROM ({CURRENT_PATIENTS_SQL}) WHERE patient_id <> 99999999),
     a AS (SELECT *, count(*) OVER (PARTITION BY gender, race, y, zip_code) >= 10 AS one FROM p),
     b AS (SELECT *, NOT one AND count(*) OVER (PARTITION BY one, gender, race, decade, zip3) >= 10 AS two FROM a),
     c AS (SELECT *, NOT one AND NOT two AND count(*) OVER (PARTITION BY one OR two, gender, race, decade) >= 10 AS three FROM b),
     d AS (SELECT patient_id, list_sort(list(DISTINCT category)) AS diagnoses
           FROM diseases JOIN e USING (encounter_id) JOIN disease_types USING (disease_type_id)
           WHERE status <> 'ruled out' GROUP BY patient_id)
SELECT gender, race, CAST(CASE WHEN one THEN y ELSE decade END AS INTEGER) AS birth_from,
       CAST(CASE WHEN one THEN y ELSE decade + 9 END AS INTEGER) AS birth_to,
       CASE WHEN one THEN zip_code WHEN two THEN zip3 END AS area, coalesce(diagnoses, []) AS diagnoses
FROM c LEFT JOIN d USING (patient_id) WHERE one OR two OR three
"""
