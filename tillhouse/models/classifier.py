"""Logistic regression classifier used for return, delay and churn scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_label_df, union_all
from tillhouse.sources.storage import materialise

HASHED_FEATURES = 2**14
REG_PARAM = 0.002
MAX_ITERATIONS = 25
TOLERANCE = 1e-4


def fit_classifier(
    examples: DataFrame, feature_columns: Sequence[str], label_column: str
) -> PipelineModel:
    """Fit a classifier for a boolean label. String and boolean features are categorical; numeric ones are used as is.

    Duplicate examples are aggregated into one weighted row in a single pass, so with low-cardinality features the
    training table does not grow with the input. Feature hashing needs no vocabulary, so null and unseen values can
    be scored. A pseudo-count of 0.5 per class keeps the model well defined when either or both classes are absent.
    """
    weighted_examples = examples.groupBy(
        *feature_columns, F.col(label_column).cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("weight"))
    prior = create_label_df(examples.sparkSession, label=[0.0, 1.0], weight=[0.5, 0.5])
    training_data = materialise(
        union_all([weighted_examples, prior]).hint("rebalance"), "training"
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_columns),
            outputCol="features",
            numFeatures=HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=REG_PARAM,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ),
    ]
    return Pipeline(stages=stages).fit(training_data)


def with_probability(
    df: DataFrame, model: PipelineModel, output_column: str
) -> DataFrame:
    """Add the predicted probability of the positive class to `df` as `output_column`."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )
