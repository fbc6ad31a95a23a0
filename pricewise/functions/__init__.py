"""Column expressions shared by the operators. All stay JVM-side (no UDFs)."""

from pricewise.functions.rounding import round_exact, round_float
from pricewise.functions.numeric import (
    clip_nullsafe,
    safe_corr,
    safe_div,
    stable_avg,
    stable_sum,
)

__all__ = [
    "round_exact",
    "round_float",
    "clip_nullsafe",
    "safe_corr",
    "safe_div",
    "stable_avg",
    "stable_sum",
]
