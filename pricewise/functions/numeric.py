"""Null-safe arithmetic, clipping, correlation and order-independent means."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from pricewise.functions.rounding import _col

_TWO_20 = float(2 ** 20)
_TWO_43 = float(2 ** 43)
_TWO_60 = float(2 ** 60)


def safe_div(num, den) -> Column:
    """Division that gives NULL instead of failing (or infinity) on a zero divisor."""
    return F.try_divide(_col(num), _col(den))


def clip_nullsafe(x, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] but keep NULL as NULL (``greatest``/``least`` skip NULLs)."""
    x = _col(x)
    return F.when(x.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), x)))


def safe_corr(x, y) -> Column:
    """Pearson correlation aggregate; NULL when either side is constant or n < 2."""
    x, y = _col(x), _col(y)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _over(agg: Column, window: WindowSpec | None) -> Column:
    return agg.over(window) if window is not None else agg


def stable_sum(x, window: WindowSpec | None = None, weight=None) -> Column:
    """Sum of doubles rounded once from the exact total, so independent of row order.

    A plain floating-point sum depends on the order rows meet, which varies with
    partitioning and file layout. Here each value is split into an integer part
    and three 20-bit fraction parts held as longs; long sums are exact and
    associative, hold 8 * 10^12 rows, and the parts are recombined once as a decimal and converted
    to the nearest double. Exact for magnitudes from 2^-8 up to 2^43 (finer bits
    below 2^-60 are dropped, still deterministically). Larger magnitudes are
    added as a plain double sum, and NaN or infinite values give NaN or
    infinity as ordinary floating-point addition would; the extremes tell whether there
    are any, so that few numbers per group are shuffled. With an integer ``weight``,
    each value counts so many times.
    """
    x = _col(x)
    times = (lambda part: part) if weight is None else (lambda part: part * _col(weight))
    infinite = F.abs(x) == F.lit(float("inf"))
    exact_range = ~F.isnan(x) & (F.abs(x) < F.lit(_TWO_43))
    v = F.when(exact_range, x)
    whole = F.floor(v)
    rest, total = v - whole, _over(F.sum(times(whole)), window).cast("decimal(38,0)")
    for _ in range(3):
        rest = rest * F.lit(_TWO_20)
        part = F.floor(rest)
        rest = rest - part
        total = (total * F.lit(2 ** 20).cast("decimal(7,0)") + _over(F.sum(times(part)), window)).cast("decimal(38,0)")
    exact = F.coalesce(total.cast("double") / F.lit(_TWO_60), F.lit(0.0))
    large = F.coalesce(_over(F.sum(F.when(~exact_range & ~F.isnan(x) & ~infinite, times(x))), window), F.lit(0.0))
    # NaN is the largest of all doubles.
    low, high = _over(F.min(x), window), _over(F.max(x), window)
    pos_inf, neg_inf = high == F.lit(float("inf")), low == F.lit(float("-inf"))
    return (
        F.when(high.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(high) | (pos_inf & neg_inf), F.lit(float("nan")))
        .when(pos_inf, F.lit(float("inf")))
        .when(neg_inf, F.lit(float("-inf")))
        .otherwise(exact + large)
    )


def stable_avg(x, window: WindowSpec | None = None, weight=None) -> Column:
    """Mean of doubles from ``stable_sum``; NULL when there are no non-NULL values.

    Dividing the rounded sum can leave the range of the values by a last digit, so the
    mean is kept within it: equal values have exactly their own value as mean.
    """
    x = _col(x)
    n = _over(F.count(x) if weight is None else F.sum(F.when(x.isNotNull(), _col(weight))), window)
    low, high = _over(F.min(x), window), _over(F.max(x), window)
    return F.when(n > 0, F.greatest(low, F.least(high, stable_sum(x, window, weight) / n)))
