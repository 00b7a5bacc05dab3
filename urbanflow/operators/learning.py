"""Supervised learning helpers on Spark ML: feature assembly, tree ensembles and error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows in a partition of training data.  Tasks read their partition from memory, decoded, for every level of every tree.
TRAINING_ROWS = 500_000


def spread_rows(df: DataFrame, most: int) -> DataFrame:
    """``df`` in partitions of about ``most`` rows if one has more, as files that compress well give; else unchanged."""
    sizes = df.select(F.spark_partition_id().alias("part")).groupBy("part").agg(F.count("*").alias("n"))
    largest, total = sizes.agg(F.max("n"), F.sum("n")).first()
    return df.repartition(-(-total // most)) if (largest or 0) > most else df


def fit_gbt(train: DataFrame, features: Sequence[str], label: str, loss: str = "squared", max_iter: int = 30,
            max_depth: int = 5, seed: int = 7) -> PipelineModel:
    """Gradient-boosted regression trees on numeric features (NULL features read as 0)."""
    filled = spread_rows(train.select(*features, label).fillna(0, subset=list(features)), TRAINING_ROWS)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="_features", labelCol=label, predictionCol="prediction", lossType=loss,
                       maxIter=max_iter, maxDepth=max_depth, seed=seed, maxBins=64)
    return Pipeline(stages=[assembler, gbt]).fit(filled)


def predict(model: PipelineModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with the column ``prediction``; NULL features are read as 0 but returned as they were."""
    kept = {f"_given_{f}": F.col(f) for f in features}
    scored = model.transform(df.withColumns(kept).fillna(0, subset=list(features)))
    return scored.withColumns({f: F.col(f"_given_{f}") for f in features}).drop("_features", *kept)


def mean_absolute_error(df: DataFrame, label: str, prediction: Column) -> float | None:
    """MAE of ``prediction`` against ``label`` (one number reaches the driver)."""
    return df.agg(F.avg(F.abs(F.col(label) - prediction))).first()[0]
