"""Loan default classifier: a single pipeline from training set columns to a probability."""

from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.features.training import FEATURES, LABEL

ModelKind = Literal["linear", "trees"]

_CLASS_PROBABILITIES = "class_probabilities"


def fit_classifier(training_df: DataFrame, kind: ModelKind = "linear") -> PipelineModel:
    """Fit a classifier on the 27 features. The returned pipeline includes all preprocessing.

    Amounts and counts span orders of magnitude, so they get a signed log transform. Missing values
    are imputed with the training mean. If the training data has only one class, the model always
    predicts that class; if it has no labels, the model predicts 0.5.
    """
    encoded = {name: _feature_encoding_sql(name) for name in FEATURES}
    means = training_df.selectExpr(
        f"avg({LABEL}) AS {LABEL}",
        *(f"avg({encoded[name]}) AS {name}" for name in FEATURES),
    ).first()
    default_rate = 0.5 if means[LABEL] is None else means[LABEL]
    if means[LABEL] in (None, 0, 1):
        return PipelineModel(
            [_add_columns_transformer({"probability": f"{default_rate}D"})]
        )

    inputs = {
        f"{name}_input": f"coalesce({encoded[name]}, {means[name] or 0}D)"
        for name in FEATURES
    }
    feature_stages = [
        _add_columns_transformer(inputs),
        VectorAssembler(inputCols=list(inputs), outputCol="features"),
    ]
    features_df = (
        PipelineModel(feature_stages).transform(training_df).select("features", LABEL)
    )
    return PipelineModel([*feature_stages, _build_estimator(kind).fit(features_df)])


def score(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Add each loan's ``probability`` of default."""
    scored = model.transform(loans)
    if _CLASS_PROBABILITIES in scored.columns:
        scored = scored.withColumn(
            "probability", vector_to_array(F.col(_CLASS_PROBABILITIES))[1]
        )
    return scored.select(*loans.columns, "probability")


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the exact ROC AUC, counting ties as half, or None unless both classes are present."""
    if scored.select(F.avg(LABEL)).first()[0] in (None, 0, 1):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL, numBins=0
    )
    return evaluator.evaluate(scored)


def _feature_encoding_sql(feature: str) -> str:
    if feature == "gender":
        return "double(gender = 'f')"
    return f"signum({feature}) * log1p(abs(double({feature})))"


def _add_columns_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _build_estimator(kind: ModelKind) -> LogisticRegression | RandomForestClassifier:
    column_params = {"labelCol": LABEL, "probabilityCol": _CLASS_PROBABILITIES}
    if kind == "linear":
        return LogisticRegression(regParam=0.01, tol=1e-4, **column_params)
    return RandomForestClassifier(
        numTrees=50, maxDepth=6, minInstancesPerNode=5, seed=0, **column_params
    )
