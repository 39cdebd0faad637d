"""Payout anomaly detection against each payee's own payout history.

Two signals are scored on a log scale: the payout amount, and the amount per order, whose variance
is expected to fall as the order count grows. The payee's historical mean and standard deviation are
shrunk towards those of all payees in the mart, which are the only baseline for a new payee. No data
from later periods is used, so a payout's score is available before it is sent and never changes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.functions.money import MONEY
from larder.operators.joins import lookup
from larder.operators.ordered import order_within_key, running_sum
from larder.storage.scratch import materialize

# Prior weights of the mart's mean and standard deviation, as pseudo-counts of payouts. The floor on
# the standard deviation keeps a perfectly regular payee from being flagged over a few cents.
_MEAN_PRIOR = 0.5
_STDDEV_PRIOR = 5
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class _Signal:
    """A payout metric, ``value``, with variance assumed inversely proportional to ``weight``."""

    name: str
    value: str
    weight: str

    @property
    def moments(self) -> dict[str, str]:
        """Per-payout SQL terms for the count, weight, weighted sum and weighted sum of squares."""
        weighted_value = f"{self.weight} * {self.value}"
        terms = {"n": "1", "weight": self.weight, "total": weighted_value}
        terms["squares"] = f"{weighted_value} * {self.value}"
        return {
            f"{self.name}_{name}": f"double({term})" for name, term in terms.items()
        }

    def judged(self, df: DataFrame) -> DataFrame:
        """Add the expected value (``usual_*``) and z-score (``z_*``) from payee and mart moments."""
        mart_prefix = f"mart_{self.name}"
        baseline_df = df.selectExpr(
            "*",
            *(
                f"own_{name} - {term} AS {name.removeprefix(f'{self.name}_')}"
                for name, term in self.moments.items()
            ),
            f"{mart_prefix}_total / {mart_prefix}_weight AS mart_mean",
            f"({mart_prefix}_squares - {mart_prefix}_total * mart_mean) / {mart_prefix}_n AS mart_variance",
        )
        expected = f"(total + {_MEAN_PRIOR} * mart_mean) / (weight + {_MEAN_PRIOR})"
        sum_sq_dev = f"squares - pow(total, 2) / greatest(weight, 1) + {_STDDEV_PRIOR} * mart_variance"
        variance = (
            f"({sum_sq_dev}) / (greatest(n - 2, 0) + {_STDDEV_PRIOR}) / {self.weight}"
        )
        stddev = f"greatest(sqrt(abs({variance})), {_MIN_STDDEV})"
        return baseline_df.selectExpr(
            *df.columns,
            f"{expected} AS usual_{self.name}",
            f"({self.value} - {expected}) / {stddev} AS z_{self.name}",
        )


_SIGNALS = (
    _Signal("amount", "log1p(double(reward_sum))", "1"),
    _Signal("per_order", "log1p(double(reward_sum) / orders_count)", "orders_count"),
)


def score_payouts(payouts_df: DataFrame, threshold: float) -> DataFrame:
    """Add the payee's expected amount, an anomaly ``score`` and ``flagged`` to each payout.

    The score is the largest absolute z-score, and ``reason`` names the signal and its direction.
    """
    materialized_df = materialize(payouts_df)
    terms = {name: term for signal in _SIGNALS for name, term in signal.moments.items()}
    payee_moments = order_within_key(
        materialized_df, ["mart", "payee_id"], ["period_start"]
    ).annotate(**{f"own_{name}": running_sum(term) for name, term in terms.items()})
    period_moments_df = materialized_df.groupBy("mart", "period_start").agg(
        *alias_expressions(**{name: f"sum({term})" for name, term in terms.items()})
    )
    running_window = "OVER (PARTITION BY mart ORDER BY period_start)"
    mart_moments_df = period_moments_df.selectExpr(
        "mart",
        "period_start",
        *(f"sum({name}) {running_window} AS mart_{name}" for name in terms),
    )
    df = lookup(payee_moments.rows, mart_moments_df, ["mart", "period_start"])
    deviations = []
    for signal in _SIGNALS:
        df, z_col = signal.judged(df), f"z_{signal.name}"
        reason = f"if({z_col} > 0, '{signal.name}_high', '{signal.name}_low')"
        deviations.append(f"struct(abs({z_col}) AS score, {reason} AS reason)")
    return df.selectExpr("*", f"greatest({', '.join(deviations)}) AS worst").selectExpr(
        *payouts_df.columns,
        f"try_cast(expm1(usual_amount) AS {MONEY}) AS usual_reward_sum",
        "round(worst.score, 4) AS score",
        f"worst.score >= {threshold} AS flagged",
        "if(flagged, worst.reason, NULL) AS reason",
    )
