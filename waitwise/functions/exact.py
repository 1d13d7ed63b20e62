"""Exact rounding of integer ratios as Spark column expressions.

Shares such as ``within * 100 / total`` are rounded from the exact quotient,
never from a floating-point approximation, so a value that lies exactly on a
half always rounds the documented way. Numerators and denominators are widened
to ``decimal(38,0)`` so sums over very large tables cannot overflow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _wide(c: Column) -> Column:
    return c.cast(WIDE)


def _exact_div(a: Column, b: Column) -> Column:
    """``a / b`` for integers where ``b`` divides ``a`` exactly."""
    return F.call_function("div", a, b)


def round_ratio_half_even(num: Column, den: Column) -> Column:
    """Integer nearest to ``num / den`` with ties to even; ``den > 0``."""
    n, d = _wide(num), _wide(den)
    rem = F.pmod(n, d)
    q = _exact_div(n - rem, d)
    twice = rem * 2
    bump = F.when(twice > d, F.lit(1)).when(twice == d, F.pmod(q, F.lit(2))).otherwise(F.lit(0))
    return (q + bump).cast("long")


def round_ratio_half_away(num: Column, den: Column) -> Column:
    """Integer nearest to ``num / den`` with ties away from zero; ``den > 0``."""
    n, d = _wide(num), _wide(den)
    mag = F.abs(n)
    rem = F.pmod(mag, d)
    q = _exact_div(mag - rem, d) + F.when(rem * 2 >= d, F.lit(1)).otherwise(F.lit(0))
    return F.when(n < 0, -q).otherwise(q).cast("long")


# Below this magnitude ``x * 10000`` fits in a long, so shares can be rounded
# with long arithmetic; larger sums take the exact decimal path.
_LONG_SAFE = 900_000_000_000_000

# Below this magnitude ``x * 10000`` is under 2^52. The double quotient then lies
# on a half only if the exact one does, as any other is further from it than the
# division can be off.
_DOUBLE_SAFE = 400_000_000_000


def _double_half_even(n: Column, d: Column) -> Column:
    return F.rint(n.cast("double") / d.cast("double")).cast("long")


def _apart(expression: Callable[[Column, Column], Column], a: Column, b: Column) -> Column:
    """``expression(a, b)`` for rare rows, kept out of the code generated for all others.

    With long expressions in it, that code outgrows the size up to which the JVM
    compiles a method, and every row runs many times slower.
    """
    pair = F.array(F.struct(a.alias("a"), b.alias("b")))
    return F.element_at(F.transform(pair, lambda x: expression(x["a"], x["b"])), 1)


def _long_half_away(n: Column, d: Column) -> Column:
    mag = F.abs(n)
    rem = F.pmod(mag, d)
    q = F.call_function("div", mag - rem, d) + F.when(rem * 2 >= d, F.lit(1)).otherwise(F.lit(0))
    return F.when(n < 0, -q).otherwise(q)


def share_pct(num: Column, den: Column, halves: str = "even") -> Column:
    """``num * 100 / den`` to 2 decimals from the exact quotient.

    Null unless ``den > 0``. ``halves`` is ``"even"`` (banker's rounding, as
    the row-level metrics use) or ``"away"`` (as the SQL-style reports use).
    Doubles or longs are used while they are exact, decimals beyond.
    """
    n, d = num.cast("long"), den.cast("long")
    if halves == "even":
        fast, exact, safe = _double_half_even(n * 10000, d), round_ratio_half_even, _DOUBLE_SAFE
    else:
        fast, exact, safe = _long_half_away(n * 10000, d), round_ratio_half_away, _LONG_SAFE
    wide = _apart(lambda a, b: exact(_wide(a) * 10000, b), num, den)
    small = (F.abs(n) < F.lit(safe)) & (d < F.lit(_LONG_SAFE))
    return F.when(d > 0, F.when(small, fast).otherwise(wide) / F.lit(100.0))


def gap_pct(target: float, num: Column, den: Column) -> Column:
    """``target - num * 100 / den`` to 2 decimals, halves away from zero."""
    t = int(round(target * 100))
    return F.when(den > 0, round_ratio_half_away(_wide(den) * t - _wide(num) * 10000, den) / F.lit(100.0))


def hundredths(x: Column) -> Column:
    """A value with at most 2 decimals as an exact count of hundredths."""
    return F.round(x * 100).cast("long")


def diff_2dp(a: Column, b: Column) -> Column:
    """``a - b`` for two 2-decimal values, exact to 2 decimals (null if either is)."""
    return (hundredths(a) - hundredths(b)) / F.lit(100.0)


def round_2dp_half_even(x: Column) -> Column:
    """Round a double to 2 decimals, halves to even, from its decimal text."""
    return F.bround(x.cast("decimal(38,10)"), 2).cast("double")
