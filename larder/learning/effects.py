"""Additive models over categorical factors of any cardinality.

A score is an intercept plus one effect per factor. Factors are fitted sequentially, each by a single
penalised Newton step on the residuals of the earlier ones. Each step is one aggregation.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.operators.joins import lookup
from larder.storage.scratch import materialize

PROBABILITY = "(1 / (1 + exp(-score)))"


@dataclass(frozen=True)
class Loss:
    """Per-row SQL for the negative gradient (``pull``) and Hessian (``weight``) at ``score``."""

    pull: str
    weight: str


def huber_loss(target: str, delta: float) -> Loss:
    """Return the Huber loss, which clips residuals at ``delta`` to limit outlier influence."""
    return Loss(f"greatest(-{delta}, least({delta}, {target} - score))", "1")


def logistic_loss(label: str) -> Loss:
    """Return the logistic loss, where the score is the log-odds that ``label`` is true."""
    return Loss(f"int({label}) - {PROBABILITY}", f"{PROBABILITY} * (1 - {PROBABILITY})")


@dataclass(frozen=True)
class EffectsModel:
    """An intercept and, for each factor, a lookup table of effects by level."""

    intercept: float
    effects: Mapping[str, DataFrame]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. Null and unseen levels contribute zero."""
        scored_df = df.selectExpr("*", f"double({self.intercept}) AS score")
        for factor, effects_df in self.effects.items():
            scored_df = lookup(scored_df, effects_df, [factor]).selectExpr(
                *df.columns, "score + coalesce(effect, 0) AS score"
            )
        return scored_df


def fit_effects(
    df: DataFrame, intercept: float, loss: Loss, penalties: Mapping[str, float]
) -> EffectsModel:
    """Fit the factors named in ``penalties``, in that order.

    Each L2 penalty is the weight of zero-effect pseudo-observations, shrinking rare levels towards 0.
    """
    model = EffectsModel(intercept, {})
    for factor, penalty in penalties.items():
        newton_step = f"sum({loss.pull}) / (sum({loss.weight}) + {penalty})"
        effects_df = materialize(
            model.score(df).groupBy(factor).agg(*alias_expressions(effect=newton_step))
        )
        model = EffectsModel(intercept, {**model.effects, factor: effects_df})
    return model
