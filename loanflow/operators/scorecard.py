"""Scorecards: additive models that assign points to each level of each categorical factor.

A level's evidence is a target encoding: the deviation of its outcome from the overall outcome
(weight of evidence in the logistic case). It is computed in one aggregation and kept as a table,
so factor cardinality is unlimited. A regression then fits one weight per factor, which discounts
the information shared by correlated factors.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from loanflow.operators.keyed import LookupTable
from loanflow.sources.workspace import cached, materialize

# Smoothing: shrink each level's evidence toward 0 by adding this many rows at the global mean.
_PRIOR_ROWS = 20
_MIN_SPREAD = 1e-9
_KEY = ["level", "factor"]


@dataclass(frozen=True)
class Scorecard:
    """A fitted model: base score, per-level ``evidence`` and weights of non-constant factors."""

    base: float
    factors: Mapping[str, Column]
    evidence: LookupTable
    weights: Mapping[str, float]

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. Levels not seen in training contribute no points."""
        active_factors = {name: self.factors[name] for name in self.weights}
        points = (
            weight * col(f"{name}_evidence") for name, weight in self.weights.items()
        )
        score = sum(points, lit(self.base)).alias("score")
        return _with_evidence(df, active_factors, self.evidence).select(
            *df.columns, score
        )


def probability(log_odds: str, epsilon: float = 0.001) -> Column:
    """Convert log odds to a probability, clipped to ``[epsilon, 1 - epsilon]``."""
    sigmoid = 1 / (1 + exp(-col(log_odds)))
    return least(greatest(sigmoid, lit(epsilon)), lit(1 - epsilon))


def fit_scorecard(
    df: DataFrame, factors: Mapping[str, Column], target: Column, *, logistic: bool
) -> Scorecard:
    """Fit a scorecard to the log odds of a binary target if ``logistic``, else to the target mean.

    Rows with identical levels are first aggregated into one weighted row, without losing
    information. The input is scanned once, and later passes use the much smaller aggregate.
    """
    levels = (value.cast("string").alias(name) for name, value in factors.items())
    weight, label = col("weight"), col("label")
    grouped_df = df.groupBy(*levels).agg(
        count("*").alias("weight"), avg(target).alias("label")
    )
    weight_sum = F.sum(weight)
    target_sum = F.sum(weight * label)

    def link(mean: Column) -> Column:
        return log(mean / (1 - mean)) if logistic else mean

    with cached(grouped_df):
        # A pseudocount of 0.5 per class keeps the log odds finite.
        mean = (
            (target_sum + 0.5) / (weight_sum + 1)
            if logistic
            else target_sum / weight_sum
        )
        row_count, mean, base_score, label_varies = grouped_df.agg(
            weight_sum, mean, link(mean), F.min(label) < F.max(label)
        ).first()
        prior = lit(mean).cast("double")
        smoothed_mean = (target_sum + _PRIOR_ROWS * prior) / (weight_sum + _PRIOR_ROWS)
        evidence_df = materialize(
            grouped_df.unpivot(["weight", "label"], list(factors), "factor", "level")
            .groupBy(*_KEY)
            .agg((link(smoothed_mean) - link(prior)).alias("evidence")),
            "evidence",
        )
        evidence_lookup = LookupTable(evidence_df, _KEY)
        varying_factors = _find_varying_factors(evidence_df, factors)
        if not (label_varies and varying_factors):
            return Scorecard(base_score or 0.0, factors, evidence_lookup, {})
        encoded_df = _with_evidence(
            grouped_df, {name: col(name) for name in varying_factors}, evidence_lookup
        )
        assembler = VectorAssembler(
            inputCols=[f"{name}_evidence" for name in varying_factors], outputCol="x"
        )
        regression = GeneralizedLinearRegression(
            family="binomial" if logistic else "gaussian",
            featuresCol="x",
            weightCol="weight",
            regParam=1 / row_count,
            tol=1e-3,
        )
        with cached(
            assembler.transform(encoded_df).select("x", weight, label)
        ) as training_df:
            model = regression.fit(training_df)
    weights = dict(zip(varying_factors, model.coefficients.toArray().tolist()))
    return Scorecard(model.intercept, factors, evidence_lookup, weights)


def _find_varying_factors(
    evidence_df: DataFrame, factor_names: Iterable[str]
) -> list[str]:
    """Return factors whose evidence varies by level. Constant factors duplicate the intercept."""
    spread_by_factor = dict(
        evidence_df.groupBy("factor")
        .agg(F.max("evidence") - F.min("evidence"))
        .collect()
    )
    return [
        name for name in factor_names if spread_by_factor.get(name, 0) > _MIN_SPREAD
    ]


def _with_evidence(
    df: DataFrame, factors: Mapping[str, Column], evidence_lookup: LookupTable
) -> DataFrame:
    for name, level in factors.items():
        keyed_df = df.withColumns({"factor": lit(name), "level": level.cast("string")})
        factor_evidence = zeroifnull("evidence").alias(f"{name}_evidence")
        df = evidence_lookup.join(keyed_df).select(*df.columns, factor_evidence)
    return df
