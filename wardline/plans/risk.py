"""How likely a patient is to be readmitted, estimated at discharge."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.skew import join_grouped
from wardline.plans.current import current_encounters
from wardline.plans.stays import READMISSION_DAYS, RULED_OUT, of_known_people, stays_and_returns
from wardline.session import Workspace
from wardline.sources.tables import read_table

# Stays discharged from here on are scored; nothing from then on is learned from.
SCORED_FROM = dt.datetime(2018, 1, 1)
# Days before an admission over which the patient's earlier admissions are counted.
LOOK_BACK = {"last_year": 365, "last_months": 60}
FEATURES = ["usual_pace", *LOOK_BACK, "nights", "diagnoses", "age_known", "age_years"]


def _day(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts))


def with_history(stays: DataFrame, encounters: DataFrame, diseases: DataFrame) -> DataFrame:
    """Stays with the columns FEATURES, all known when the patient leaves.

    ``usual_pace`` is the logarithm of the patient's earlier admissions per year since the
    first admission on record; one admission and one year are added, so that new
    patients start at a moderate pace.  Earlier means on a day before the admission.
    Diagnoses count if recorded by the discharge.

    Admissions are counted per patient and day first, so a patient's history is no
    longer than the calendar, however many encounters they have.
    """
    admitted = of_known_people(encounters).where("admit_date IS NOT NULL")
    days = admitted.groupBy("patient_id", _day(F.col("admit_date")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("patient_id").orderBy("day")
    before = {"earlier": Window.unboundedPreceding} | {name: -length for name, length in LOOK_BACK.items()}
    history = days.select(
        "patient_id", "day",
        *[F.coalesce(F.sum("n").over(by_day.rangeBetween(start, -1)), F.lit(0)).alias(name) for name, start in before.items()],
    )
    known = (
        join_grouped(
            diseases.where(F.col("status") != RULED_OUT).select("encounter_id", "disease_type_id", "recorded_at"),
            stays.select("encounter_id", "discharge_date"), ["encounter_id"],
        )
        .where("recorded_at <= discharge_date")
        .groupBy("encounter_id")
        .agg(F.size(F.collect_set("disease_type_id")).alias("diagnoses"))
    )
    opened = days.agg(F.min("day").alias("opened"))  # one row
    years = (F.col("day") - F.col("opened")) / 365.25
    return (
        stays.withColumn("day", _day(F.col("admit_date")))
        .join(history, ["patient_id", "day"])
        .join(known, "encounter_id", "left")
        .join(F.broadcast(opened))
        .select(
            *stays.columns,
            F.log((F.col("earlier") + 1) / (years + 1)).alias("usual_pace"),
            *LOOK_BACK,
            F.log1p(_day(F.col("discharge_date")) - F.col("day")).alias("nights"),
            F.coalesce("diagnoses", F.lit(0)).alias("diagnoses"),
            F.col("age").isNotNull().cast("int").alias("age_known"),
            F.coalesce("age", F.lit(0)).alias("age_years"),
        )
    )


def _vectors(stays: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(stays)


def fit_readmission_model(stays: DataFrame, before: dt.datetime = SCORED_FROM) -> LogisticRegressionModel | None:
    """Logistic regression on the stays whose READMISSION_DAYS had passed ``before`` then; None if there are none.

    ``stays`` are those of :func:`with_history` with ``readmitted``.
    """
    over = F.lit(before - dt.timedelta(days=READMISSION_DAYS)).cast("timestamp_ntz")
    past = stays.where(F.col("discharge_date") < over).withColumn("label", F.col("readmitted").cast("double"))
    if past.isEmpty():
        return None
    return LogisticRegression(family="binomial", regParam=1e-4, maxIter=100, tol=1e-9).fit(_vectors(past))


def readmission_risks(stays: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """encounter_id, risk and readmitted of each stay; without a model the risk is null."""
    if model is None:
        return stays.select("encounter_id", F.lit(None).cast("double").alias("risk"), "readmitted")
    scored = model.transform(_vectors(stays))
    return scored.select("encounter_id", vector_to_array("probability")[1].alias("risk"), "readmitted")


def readmission_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk of readmission within 30 days for each stay discharged since 2018, by a model of the years before.

    The fitted model is stored in the run's folder, and the stays are scored with the stored one.
    """
    ws = Workspace.fresh(spark, "risk")
    current_encounters(read_table(spark, source_dir, "encounters")).write.saveAsTable(ws.table("encounters"))
    encounters = spark.table(ws.table("encounters"))
    stays = with_history(stays_and_returns(encounters), encounters, read_table(spark, source_dir, "diseases"))
    stays.select("encounter_id", "discharge_date", "readmitted", *FEATURES).write.saveAsTable(ws.table("stays"))
    stays = spark.table(ws.table("stays"))
    model = fit_readmission_model(stays)
    if model is not None:
        model.save(ws.folder("readmission_model"))
        model = LogisticRegressionModel.load(ws.folder("readmission_model"))
    return readmission_risks(stays.where(F.col("discharge_date") >= F.lit(SCORED_FROM).cast("timestamp_ntz")), model)
