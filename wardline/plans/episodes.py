"""Stays that belong together, and stays that met an infection.

Both reports work on days first: within a day, a patient's or a department's
encounters are few, whatever share of all rows they have, and what a day leaves
behind is a row or two.  So nobody's whole history has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.skew import broadcast_if_small, join_grouped
from wardline.plans.current import CURRENT_ENCOUNTERS_SQL
from wardline.plans.stays import RULED_OUT, _current, _micros, of_known_people
from wardline.sources.tables import read_table

# Hours between a discharge and the next admission within one episode of care.
EPISODE_GAP_HOURS = 24
INFECTIOUS = "infectious"
MICROS_PER_HOUR = 3_600_000_000


def _linked(spells: DataFrame, within: list[str]) -> DataFrame:
    """Number the runs of spells (started_at, ended_at) that overlap or follow closely, from 1 in each group."""
    ordered = Window.partitionBy(*within).orderBy("started_at", "first_id")
    ended = F.max("ended_at").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    fresh = ended.isNull() | (F.col("started_at") > ended + F.expr(f"INTERVAL {EPISODE_GAP_HOURS} HOURS"))
    return spells.withColumn("__fresh", fresh.cast("int")).withColumn("episode", F.sum("__fresh").over(ordered).cast("int")).drop("__fresh")


def _joined(linked: DataFrame, within: list[str]) -> DataFrame:
    """One spell for each run, its departments in order and without entries equal to the one before."""
    in_order = F.array_sort(F.collect_list(F.struct("started_at", "first_id", "department_path")))
    runs = linked.groupBy(*within, "episode").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.min("first_id").alias("first_id"),
        F.sum("encounters").alias("encounters"),
        F.flatten(F.transform(in_order, lambda s: s["department_path"])).alias("department_path"),
    )
    changes = F.expr("filter(department_path, (d, i) -> i = 0 OR d <> department_path[i - 1])")
    return runs.withColumn("department_path", changes)


def episodes(encounters: DataFrame) -> DataFrame:
    """Join each patient's overlapping or closely following encounters into episodes of care.

    ``encounters`` has one row per encounter.  Encounters are joined by their day of
    admission first; the few spells that each day leaves are then joined per patient.
    """
    known = of_known_people(encounters).where(F.col("discharge_date") >= F.col("admit_date"))
    spells = known.select(
        "patient_id",
        F.to_date("admit_date").alias("day"),
        F.col("admit_date").alias("started_at"),
        F.col("discharge_date").alias("ended_at"),
        F.col("encounter_id").alias("first_id"),
        F.lit(1).cast("bigint").alias("encounters"),
        F.array("department_id").alias("department_path"),
    )
    of_days = _joined(_linked(spells, ["patient_id", "day"]), ["patient_id", "day"]).drop("episode", "day")
    whole = _joined(_linked(of_days, ["patient_id"]), ["patient_id"])
    return whole.select("patient_id", "episode", "started_at", "ended_at", "encounters", "department_path")


def infectious_encounters(diseases: DataFrame, types: DataFrame) -> DataFrame:
    """The encounters with an infectious disease that wasn't ruled out, each once."""
    kinds = broadcast_if_small(types.where(F.col("category") == INFECTIOUS).select("disease_type_id"))
    return diseases.where(F.col("status") != RULED_OUT).join(kinds, "disease_type_id", "left_semi").select("encounter_id").distinct()


def exposures(encounters: DataFrame, infectious: DataFrame) -> DataFrame:
    """How many infectious stays each stay shared its department with, and the hours shared with all of them.

    Stays aren't compared with each other.  Running counts of infectious arrivals
    and departures tell how many were there, and running sums of their times how many
    hours they had spent until then; a stay's exposure is the difference between its
    discharge and its admission.
    """
    marked = join_grouped(encounters.where(F.col("discharge_date") > F.col("admit_date")), infectious.withColumn("__sick", F.lit(True)), ["encounter_id"], "left")
    came, left = _micros(F.col("admit_date")), _micros(F.col("discharge_date"))
    stays = marked.select("encounter_id", "department_id", F.coalesce("__sick", F.lit(False)).alias("infectious"), came.alias("came"), left.alias("gone"))

    def moment(at: str, order: int, arrived: Column, departed: Column) -> Column:
        # At the same time: a discharge asks before arrivals count, an admission after departures.
        return F.struct(F.col(at).alias("at"), F.lit(order).alias("order"), arrived.cast("int").alias("arrived"), departed.cast("int").alias("departed"))

    no, sick = F.lit(False), F.col("infectious")
    moments = F.array(moment("gone", 0, no, no), moment("came", 1, sick, no), moment("gone", 1, no, sick), moment("came", 2, no, no))
    moments = stays.select("encounter_id", "department_id", F.explode(F.filter(moments, lambda m: (m["order"] != 1) | sick)).alias("m")).select("encounter_id", "department_id", "m.*")
    moments = moments.withColumn("day", F.floor(F.col("at") / (24 * MICROS_PER_HOUR)))
    exact = F.col("at").cast("decimal(18,0)")
    sums = {"arrived": F.col("arrived"), "departed": F.col("departed"), "balance": exact * (F.col("arrived") - F.col("departed"))}
    # What earlier days left behind: one row for each department and day.
    days = moments.groupBy("department_id", "day").agg(*(F.sum(v).alias(k) for k, v in sums.items()))
    before = Window.partitionBy("department_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("department_id", "day", *(F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"__{k}") for k in sums))
    until_now = Window.partitionBy("department_id", "day").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.select("encounter_id", "department_id", "day", "at", "order", *(F.sum(v).over(until_now).alias(k) for k, v in sums.items()))
    asked = join_grouped(running.where(F.col("order") != 1), days, ["department_id", "day"])
    arrived, departed, balance = (F.col(k) + F.col(f"__{k}") for k in sums)
    spent = exact * (arrived - departed) - balance
    at_end = F.col("order") == 0
    seen = asked.groupBy("encounter_id").agg(
        F.sum(F.when(at_end, arrived).otherwise(-departed)).alias("contacts"), F.sum(F.when(at_end, spent).otherwise(-spent)).alias("shared")
    )
    own = F.when(sick, F.col("gone") - F.col("came")).otherwise(0)
    return stays.join(seen, "encounter_id").select(
        "encounter_id",
        "department_id",
        "infectious",
        (F.col("contacts") - sick.cast("int")).cast("bigint").alias("contacts"),
        ((F.col("shared") - own).cast("double") / MICROS_PER_HOUR).alias("exposure_hours"),
    )


# --- jobs ------------------------------------------------------------------------


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous episodes of care: encounters that overlap or follow within a day count as one."""
    return episodes(_current(spark, source_dir))


def infection_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infectious stays that each hospital stay shared its department with, and for how long."""
    sick = infectious_encounters(read_table(spark, source_dir, "diseases"), read_table(spark, source_dir, "disease_types"))
    return exposures(_current(spark, source_dir), sick)


EPISODES_SQL = f"""
WITH e AS (SELECT * FROM ({CURRENT_ENCOUNTERS_SQL}) WHERE patient_id <> 99999999 AND discharge_date >= admit_date),
m AS (SELECT *, max(discharge_date) OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM e),
n AS (SELECT *, sum(CASE WHEN until IS NULL OR admit_date > until + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
             OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id) AS episode FROM m),
d AS (SELECT *, lag(department_id) OVER (PARTITION BY patient_id, episode ORDER BY admit_date, encounter_id) AS before FROM n)
SELECT patient_id, CAST(episode AS INTEGER), min(admit_date), max(discharge_date), count(*),
       list(department_id ORDER BY admit_date, encounter_id) FILTER (before IS NULL OR before <> department_id)
FROM d GROUP BY patient_id, episode
"""

EXPOSURES_SQL = f"""
WITH e AS (SELECT * FROM ({CURRENT_ENCOUNTERS_SQL}) WHERE discharge_date > admit_date),
s AS (SELECT DISTINCT encounter_id FROM diseases JOIN disease_types USING (disease_type_id) WHERE status <> 'ruled out' AND category = 'infectious'),
i AS (SELECT e.* FROM e JOIN s USING (encounter_id))
SELECT e.encounter_id, e.department_id, e.encounter_id IN (SELECT encounter_id FROM s), count(i.encounter_id),
       coalesce(sum(date_diff('microsecond', greatest(e.admit_date, i.admit_date), least(e.discharge_date, i.discharge_date)))
                FILTER (i.encounter_id IS NOT NULL), 0) / 3.6e9
FROM e LEFT JOIN i ON i.department_id = e.department_id AND i.encounter_id <> e.encounter_id
  AND i.admit_date < e.discharge_date AND i.discharge_date > e.admit_date
GROUP BY ALL
"""
