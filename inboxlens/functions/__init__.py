"""Column expressions shared by the reports."""

from inboxlens.functions.dates import (
    index_month,
    index_year,
    month_gap,
    month_index,
    month_of,
    ntz,
    shift_month,
    year_of,
)
from inboxlens.functions.metrics import action_kind, ratio, success_label

__all__ = [
    "action_kind",
    "index_month",
    "index_year",
    "month_gap",
    "month_index",
    "month_of",
    "ntz",
    "ratio",
    "shift_month",
    "success_label",
    "year_of",
]
