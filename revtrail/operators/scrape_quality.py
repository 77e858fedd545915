"""Recognising partial scrapes from per-file volume, learnt from the ledger's flags.

Each completed file is described only by its history: how many review rows, schools
and pages it holds, against the larger of the two neighbouring completed files
(previous and next by file id). A partial scrape stands out as a dip against both
neighbours, which a growing or shrinking trend does not produce. A class-weighted logistic regression (Spark ML) learns the enabled
flag; every file is scored by a model trained on the other folds, so the reported
predictions are honest cross-validated ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from revtrail.session import cut_lineage

COUNTS = ["rows", "schools", "pages"]
FOLDS = 5


def file_features(file_log: DataFrame, reviews_log: DataFrame) -> DataFrame:
    """Volume features of each completed file, with its enabled flag as ``label``."""
    per = reviews_log.groupBy("file_log_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("school_id").alias("schools"),
        F.count_distinct("stage_id").alias("pages"),
    )
    done = file_log.filter(F.col("status") == 1).select("file_log_id", F.col("enabled").cast("double").alias("label"))
    df = done.join(per, "file_log_id", "left").fillna(0, COUNTS)
    # The ledger has one row per file; this window runs over that small table.
    w = Window.orderBy("file_log_id")
    feats = []
    for c in COUNTS:
        x = F.col(c).cast("double")
        prev = F.coalesce(F.lag(c).over(w).cast("double"), x)
        nxt = F.coalesce(F.lead(c).over(w).cast("double"), x)
        # log of the count against the larger neighbour: a dip against both is negative
        ref = F.greatest(prev, nxt)
        df = df.withColumn(f"{c}_dip", F.when((ref > 0) & (x > 0), F.log(x / ref)).otherwise(F.lit(-5.0)))
        feats.append(f"{c}_dip")
    return df, feats


def _weights(train: DataFrame) -> DataFrame:
    """Balance the classes: each class carries half of the total weight."""
    counts = {r[0]: r[1] for r in train.groupBy("label").count().collect()}  # two classes
    n = sum(counts.values())
    w = F.lit(1.0)
    for label, k in counts.items():
        w = F.when(F.col("label") == label, F.lit(n / (2.0 * k))).otherwise(w)
    return train.withColumn("weight", w)


def _model(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.01, maxIter=200),
    ])


def partial_scrape_classifier(file_log: DataFrame, reviews_log: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Out-of-fold predictions for every completed file: predicted_enabled and score."""
    df, feats = file_features(file_log, reviews_log)
    # Stratified folds: files are dealt to folds within each class, so every training
    # set holds both classes whenever a class has at least two files.
    strat = Window.partitionBy("label").orderBy("file_log_id")
    df = df.withColumn("fold", (F.row_number().over(strat) % folds).cast("int"))
    df = cut_lineage(df)  # read again for every fold
    scored = []
    for k in range(folds):
        train, test = df.filter(F.col("fold") != k), df.filter(F.col("fold") == k)
        if train.select("label").distinct().count() < 2:
            # one class only: predict it with certainty
            only = train.select("label").first()
            lab = 1.0 if only is None else only[0]
            scored.append(test.select("file_log_id", F.lit(lab).alias("score")))
            continue
        model = _model(feats).fit(_weights(train))
        pred = model.transform(test)
        scored.append(pred.select("file_log_id", vector_to_array("probability")[1].alias("score")))
    out = reduce(DataFrame.unionByName, scored)
    return out.select("file_log_id", (F.col("score") >= 0.5).cast("int").alias("predicted_enabled"),
                      F.col("score").cast("double"))


def recall_by_class(predictions: DataFrame, file_log: DataFrame) -> dict[int, float]:
    """Recall on each enabled value (0 and 1) of the given predictions."""
    j = predictions.join(file_log.select("file_log_id", "enabled"), "file_log_id")
    rows = j.groupBy("enabled").agg(F.avg((F.col("predicted_enabled") == F.col("enabled")).cast("double"))).collect()
    return {int(r[0]): float(r[1]) for r in rows}
