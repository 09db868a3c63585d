"""Fit MLlib linear models on one DataFrame and score another.

Numeric features must be finite and non-null. If the training set is empty, every row gets a default score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def score_probability(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression and add the ``probability`` that the boolean ``label`` is true to ``scoring_df``."""
    if training_df.isEmpty():
        return scoring_df.withColumn("probability", lit(0.5))
    examples_df = _assemble_features(training_df, features).selectExpr(
        "features", "double(label) AS label"
    )
    model = LogisticRegression(regParam=0.003, tol=1e-4, family="binomial").fit(
        examples_df
    )
    predictions_df = model.transform(_assemble_features(scoring_df, features))
    return predictions_df.select(
        *scoring_df.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def score_linear(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Fit a single-pass least-squares regression of ``target`` and add its ``prediction`` to ``scoring_df``."""
    if training_df.isEmpty():
        return scoring_df.withColumn("prediction", lit(None).cast("double"))
    # A small ridge penalty keeps the normal equations solvable when a feature is constant.
    model = LinearRegression(labelCol=target, solver="normal", regParam=1e-9).fit(
        _assemble_features(training_df, features)
    )
    return model.transform(_assemble_features(scoring_df, features)).select(
        *scoring_df.columns, "prediction"
    )


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
