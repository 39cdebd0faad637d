"""Courier earnings per delivery and per month under the two pay schemes."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Tier:
    """A pay tier that pays a ``share`` of the order total, with a minimum of ``floor``.

    It applies to deliveries whose own rating satisfies the SQL predicate ``fits``.
    """

    fits: str
    share: Decimal
    floor: int

    @property
    def earned_share(self) -> str:
        """SQL expression for the courier's share of the delivery's ``order_sum``."""
        return f"order_sum * {self.share}"


# The pay tiers (first match applies), the fallback pay when none matches, and the fraction of a
# transfer that remains after the payment provider's commission.
TIERS = (
    Tier("rate < 4", Decimal("0.05"), 100),
    Tier("rate < 4.5", Decimal("0.07"), 150),
    Tier("rate < 4.9", Decimal("0.08"), 175),
    Tier("rate >= 4.9", Decimal("0.10"), 200),
)
FALLBACK_PAY = 200
NET_PAY_RATE = Decimal("0.95")


@dataclass(frozen=True)
class PayScheme:
    """Rules for computing a payout from deliveries.

    Attributes:
        skips_ties: Whether to skip a tier when the earned share equals its floor. This also skips
            every tier when the order sum is null.
        commission_on_pay: Whether the commission is deducted from pay as well as from tips.
        pools_years: Whether a month's payout includes the same calendar month of all other years.
    """

    skips_ties: bool
    commission_on_pay: bool
    pools_years: bool
    tiers: tuple[Tier, ...] = TIERS

    @property
    def pay(self) -> str:
        """SQL expression for one delivery's pay, based on its ``rate`` and ``order_sum``."""
        cases = []
        for tier in self.tiers:
            no_tie_clause = (
                f" AND {tier.earned_share} <> {tier.floor}" if self.skips_ties else ""
            )
            amount = f"greatest({tier.earned_share}, {tier.floor})"
            cases.append(f"WHEN {tier.fits}{no_tie_clause} THEN {amount}")
        return f"CASE {' '.join(cases)} ELSE {FALLBACK_PAY} END"

    def reward(self, pay: str, tips: str) -> str:
        """Return a SQL expression for the unrounded net payout from ``pay`` and ``tips``."""
        if self.commission_on_pay:
            return f"({pay} + {tips}) * {NET_PAY_RATE}"
        return f"{pay} + {tips} * {NET_PAY_RATE}"


# CODED is how payroll has always been computed; DOCUMENTED follows the couriers' written terms.
CODED = PayScheme(skips_ties=True, commission_on_pay=True, pools_years=True)
DOCUMENTED = PayScheme(skips_ties=False, commission_on_pay=False, pools_years=False)
