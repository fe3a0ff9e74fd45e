"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """About `per_label` documents of each label (all, if there are fewer), as pandas columns text and label.

    `documents` has id and text, `labels` has id and label; null labels and texts are left
    out.  Rows are chosen by their id's hash, so reruns fit the same model.  Only the
    chosen ids are sent to the tasks; no text is shuffled.
    """
    labels = labels.where("label IS NOT NULL")
    counts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    wanted = F.lit(False)
    for label, n in counts.items():
        wanted |= (F.col("label") == label) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, per_label / n)))
    chosen = documents.join(F.broadcast(labels.where(wanted)), "id").where("text IS NOT NULL")
    return chosen.select("id", "text", "label").toPandas().sort_values("id", ignore_index=True)
