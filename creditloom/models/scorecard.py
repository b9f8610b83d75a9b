"""Logistic regression scorecard with interpretable coefficients and per-loan reason codes."""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.features.training import FEATURES, LABEL
from creditloom.operators.frames import literal_frame
from creditloom.storage import files

# L2 regularisation strength. The objective is mean log loss + RIDGE_PENALTY / 2 * sum(weight ** 2).
RIDGE_PENALTY = 0.01

RISK_THRESHOLD = 0.25
REASONS_PER_LOAN = 3


@dataclass(frozen=True)
class Term:
    """One feature of a scorecard. ``weight`` is the change in log odds per standard deviation."""

    feature: str
    mean: float | None
    stddev: float | None
    weight: float | None = None

    def standardised(self) -> Column:
        """Return the feature's z-score, or 0 if it is null or has zero variance."""
        if not self.stddev:
            return F.lit(0.0)
        return F.coalesce(
            (_encode_feature(self.feature) - self.mean) / self.stddev, F.lit(0.0)
        )


@dataclass(frozen=True)
class Scorecard:
    """Per-feature terms and an intercept. Weights are None if the training set had one class."""

    terms: tuple[Term, ...]
    default_rate: float
    intercept: float | None = None

    @classmethod
    def fit(cls, training_df: DataFrame) -> Self:
        """Fit the scorecard. ``training_df`` is read twice, so it should be materialized."""
        summary = training_df.select(
            F.avg(LABEL), *map(_mean_and_stddev, FEATURES)
        ).first()
        default_rate, *moments = summary
        terms = tuple(
            Term(name, *moment) for name, moment in zip(FEATURES, moments, strict=True)
        )
        if default_rate in (None, 0, 1):
            return cls(terms, 0.5 if default_rate is None else default_rate)

        features = array_to_vector(F.array(*(term.standardised() for term in terms)))
        model = LogisticRegression(
            labelCol=LABEL, regParam=RIDGE_PENALTY, standardization=False, maxIter=200
        ).fit(training_df.select(features.alias("features"), LABEL))
        term_weights = zip(terms, model.coefficients.toArray().tolist(), strict=True)
        fitted_terms = tuple(
            replace(term, weight=weight) for term, weight in term_weights
        )
        return cls(fitted_terms, default_rate, model.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scorecard written by :meth:`save`."""
        payload = json.loads(files.read_marker(spark, path))
        return cls(
            **payload | {"terms": tuple(Term(**term) for term in payload["terms"])}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scorecard as one line of JSON."""
        files.write_marker(spark, path, json.dumps(asdict(self)))

    def probability(self) -> Column:
        """Return the predicted probability of default, or the default rate without weights."""
        if self.intercept is None:
            return F.lit(self.default_rate)
        return _sigmoid(
            self.intercept + sum(t.standardised() * t.weight for t in self.terms)
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table, with one row per feature and one for the ``intercept``."""
        rows = [
            (term.feature, term.mean, term.stddev, term.weight) for term in self.terms
        ]
        rows.append(("intercept", None, None, self.intercept))
        schema = "term string, mean_value double, stddev_value double, weight double"
        return literal_frame(spark, rows, schema)

    def reasons(
        self,
        loans: DataFrame,
        threshold: float = RISK_THRESHOLD,
        top_n: int = REASONS_PER_LOAN,
    ) -> DataFrame:
        """Return the top risk factors for each loan whose ``probability`` is >= ``threshold``.

        ``log_odds`` is the feature's contribution relative to its mean, and
        ``probability_increase`` is how much lower the probability would be at that mean.
        """
        contributions = F.array(
            *(
                F.struct(
                    (term.standardised() * (term.weight or 0.0)).alias("log_odds"),
                    F.lit(term.feature).alias("feature"),
                    _encode_feature(term.feature).alias("value"),
                    F.lit(term.mean).cast("double").alias("mean_value"),
                )
                for term in self.terms
            )
        )
        intercept = F.lit(self.intercept).cast("double")
        total_log_odds = F.aggregate(
            "effects.log_odds", intercept, lambda acc, x: acc + x
        )
        probability = _sigmoid(F.col("total"))
        top_contributions = F.slice(F.sort_array("effects", asc=False), 1, top_n)
        log_odds = F.col("effect.log_odds")
        probability_at_mean = _sigmoid(F.col("total") - log_odds)
        return (
            loans.select("loan_id", contributions.alias("effects"))
            .withColumn("total", total_log_odds)
            .filter(probability >= threshold)
            .select(
                "loan_id",
                "total",
                F.posexplode(top_contributions).alias("position", "effect"),
            )
            .filter(log_odds > 0)
            .select(
                "loan_id",
                probability.alias("probability"),
                (F.col("position") + 1).alias("place"),
                "effect.feature",
                "effect.value",
                "effect.mean_value",
                log_odds,
                (probability - probability_at_mean).alias("probability_increase"),
            )
        )


def _encode_feature(feature: str) -> Column:
    value = F.col(feature)
    return (value == "f" if feature == "gender" else value).cast("double")


def _mean_and_stddev(feature: str) -> Column:
    value = _encode_feature(feature)
    # Floating-point error can give a constant feature a nonzero stddev, so compare min and max.
    stddev = F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))
    return F.struct(F.avg(value), stddev)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
