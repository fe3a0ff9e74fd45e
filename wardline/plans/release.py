"""Publishing hospital tables whose declared keys and references hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.temporal import timestamp_from_year
from wardline.operators.keys import KeyViolation, orphan_references, require_key
from wardline.operators.skew import join_grouped
from wardline.operators.versions import latest_per_key
from wardline.plans.current import current_encounters, current_patients
from wardline.plans.subsets import SUBSET_FROM_YEAR
from wardline.session import Workspace, configure
from wardline.sinks.keyed import PRIMARY_KEY
from wardline.sinks.tables import replace_table
from wardline.sources.tables import read_table

KEYS = {"patients": "patient_id", "encounters": "encounter_id", "diseases": "disease_id", "medications": "medication_id"}
REFERENCES = (
    ("encounters", "patient_id", "patients"),
    ("diseases", "encounter_id", "encounters"),
    ("medications", "encounter_id", "encounters"),
)


def with_fate(rows: DataFrame, reference: str, parents: DataFrame, wanted: Column) -> DataFrame:
    """``rows`` with what becomes of each: broken_reference, written if ``wanted``, else outside.

    ``parents`` has the distinct values of ``reference`` in the parent table;
    its other columns may be used by ``wanted``.
    """
    known = parents.withColumn("__known", F.lit(True))
    broken = F.col(reference).isNotNull() & F.col("__known").isNull()
    fate = F.when(broken, "broken_reference").when(wanted, "written").otherwise("outside")
    return join_grouped(rows, known, [reference], "left").select(*[F.col(c) for c in rows.columns], fate.alias("__fate"))


def release_subset(tables: dict[str, DataFrame], year: int, ws: Workspace) -> DataFrame:
    """Store the encounters admitted since ``year`` with their patients, diagnoses and orders.

    Each stored table has its source's layout, one current row per key, and the
    key declared as a table property; keys and references are checked on what
    was stored.  Returns one row per table that accounts for all source rows.
    """
    stored, accounts = {}, []

    def store(name: str, sorted_rows: DataFrame) -> None:
        key = KEYS[name]
        chosen = sorted_rows.where(F.col("__fate") == "written").select(*tables[name].columns)
        stored[name] = replace_table(chosen, ws.table(name), properties={PRIMARY_KEY: key})
        fates = {r["__fate"]: r["count"] for r in sorted_rows.groupBy("__fate").count().collect()}
        rows, keyed = tables[name].agg(F.count(F.lit(1)), F.count(key)).first()
        known = [fates.get(f, 0) for f in ("broken_reference", "outside", "written")]
        accounts.append((name, rows, rows - keyed, keyed - sum(known), *known))

    people = tables["patients"].select("patient_id").where("patient_id IS NOT NULL").distinct()
    since = timestamp_from_year(F.col("admit_date"), year)
    store("encounters", with_fate(current_encounters(tables["encounters"]), "patient_id", people, since))
    visited = stored["encounters"].select("patient_id").where("patient_id IS NOT NULL").distinct()
    in_release = F.col("__released").isNotNull()
    patients = current_patients(tables["patients"]).join(visited.withColumn("__released", F.lit(1)), "patient_id", "left")
    store("patients", patients.withColumn("__fate", F.when(in_release, "written").otherwise("outside")))
    written = stored["encounters"].select("encounter_id", F.lit(1).alias("__released"))
    encounters = tables["encounters"].select("encounter_id").where("encounter_id IS NOT NULL").distinct()
    parents = encounters.join(written, "encounter_id", "left")
    for name, version in (("diseases", "recorded_at"), ("medications", "ordered_at")):
        current = latest_per_key(tables[name], KEYS[name], version)
        store(name, with_fate(current, "encounter_id", parents, in_release))

    for name, key in KEYS.items():
        require_key(stored[name], key, name)
    for child, reference, parent in REFERENCES:
        if orphan_references(stored[child], child, KEYS[child], reference, stored[parent], KEYS[parent]).head(1):
            raise KeyViolation(f"{child}: {reference} refers to rows that {parent} lacks")
    return tables["patients"].sparkSession.createDataFrame(
        accounts,
        "table_name string, source_rows bigint, null_key bigint, superseded bigint, "
        "broken_reference bigint, outside bigint, written bigint",
    )


def keyed_subset_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the encounters since 2010 and what belongs to them; account for every source row."""
    configure(spark)
    tables = {name: read_table(spark, source_dir, name) for name in KEYS}
    return release_subset(tables, SUBSET_FROM_YEAR, Workspace.fresh(spark, "release"))


RELEASE_ACCOUNT_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY loaded_at DESC) AS n FROM encounters),
ef AS (SELECT *, CASE WHEN encounter_id IS NULL THEN 'k' WHEN n > 1 THEN 's'
              WHEN patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
              THEN 'b' WHEN admit_date >= TIMESTAMP '2010-01-01' THEN 'w' ELSE 'o' END AS fate FROM e),
w AS (SELECT encounter_id, patient_id FROM ef WHERE fate = 'w'),
pf AS (SELECT CASE WHEN patient_id IS NULL THEN 'k'
              WHEN row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) > 1 THEN 's'
              WHEN patient_id IN (SELECT patient_id FROM w WHERE patient_id IS NOT NULL) THEN 'w' ELSE 'o' END AS fate FROM patients),
c AS (SELECT 'diseases' AS t, disease_id AS id, encounter_id, recorded_at AS made FROM diseases
      UNION ALL SELECT 'medications', medication_id, encounter_id, ordered_at FROM medications),
cf AS (SELECT t, CASE WHEN id IS NULL THEN 'k'
              WHEN row_number() OVER (PARTITION BY t, id ORDER BY made DESC) > 1 THEN 's'
              WHEN encounter_id NOT IN (SELECT encounter_id FROM encounters) THEN 'b'
              WHEN encounter_id IN (SELECT encounter_id FROM w) THEN 'w' ELSE 'o' END AS fate FROM c),
f AS (SELECT 'encounters' AS t, fate FROM ef UNION ALL SELECT 'patients', fate FROM pf UNION ALL SELECT t, fate FROM cf)
SELECT t, count(*), count(*) FILTER (fate = 'k'), count(*) FILTER (fate = 's'), count(*) FILTER (fate = 'b'),
       count(*) FILTER (fate = 'o'), count(*) FILTER (fate = 'w')
FROM f GROUP BY t
"""
