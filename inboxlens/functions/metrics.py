"""Ratios, action kinds and the campaign success label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN = "open"
CLICK = "click"
BOUNCE = "bounce"
HARD = "hard"
HARD_BOUNCE = "hard_bounce"


def action_kind(action: str = "action", bounce_type: str = "type") -> Column:
    """The funnel step of an activity row: 'open', 'click', 'hard_bounce' or NULL.

    Values match exactly as stored; soft and untyped bounces belong to no step.
    """
    a, t = F.col(action), F.col(bounce_type)
    return (F.when(a == OPEN, F.lit(OPEN))
            .when(a == CLICK, F.lit(CLICK))
            .when((a == BOUNCE) & (t == HARD), F.lit(HARD_BOUNCE)))


def ratio(numerator, denominator) -> Column:
    """Floating-point division; NULL when the denominator is 0 or either side is NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def success_label(rate="report_summary_click_rate", threshold: float = 0.07) -> Column:
    """1 when the click rate is strictly above ``threshold``, otherwise 0 (also when NULL)."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.when(r > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")
