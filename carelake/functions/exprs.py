"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """A DATE from a trimmed ``yyyy-MM-dd`` string naming a real calendar day, else NULL."""
    s = F.trim(col(c))
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def utc_timestamp(c: str | Column) -> Column:
    """A TIMESTAMP from a ``yyyy-MM-dd HH:mm:ss`` string read as UTC, else NULL.

    The zone is appended to the text, so the result does not depend on the session time zone.
    """
    s = col(c)
    return F.when(
        s.rlike(DATETIME_PATTERN),
        F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def iso_utc_timestamp(c: str | Column) -> Column:
    """A TIMESTAMP from ISO-8601 UTC text ``yyyy-MM-ddTHH:mm:ss[.fraction]Z``, else NULL."""
    s = col(c)
    return F.when(s.rlike(ISO_UTC_PATTERN), s.try_cast("timestamp"))


def floor_div(num: Column, den: Column) -> Column:
    """Exact integer floor division of non-negative longs (``num div den``)."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def ratio_half_up(num: str | Column, den: str | Column, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    Both inputs are non-negative integers (counts or sums of whole days), so the rounding is
    done in integer arithmetic and a true tie such as 12.25 is never lost to binary fractions.
    NULL when the denominator is 0 or NULL.
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    k = 2 * factor * 10**scale
    q = floor_div(n * F.lit(k) + d, d * F.lit(2))
    return F.when(d > 0, q / F.lit(float(10**scale)))


def pct_half_up(num: str | Column, den: str | Column, scale: int) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL on a zero denominator."""
    return ratio_half_up(num, den, scale, factor=100)


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round a DOUBLE half away from zero on its shortest decimal form (Spark's ``round``)."""
    return F.round(col(c), scale)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a DOUBLE, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a BIGINT that is 0 rather than NULL for no rows."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def flag(cond: Column) -> Column:
    """1.0 when ``cond`` is true, else 0.0 (NULL counts as false)."""
    return F.when(cond, 1.0).otherwise(0.0)


def band(c: str | Column, bounds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label by the first ``c < bound``; anything else, NULL included, gets ``otherwise``."""
    x = col(c)
    expr = None
    for bound, label in bounds:
        expr = F.when(x < bound, label) if expr is None else expr.when(x < bound, label)
    return expr.otherwise(otherwise)


def prefix_category(c: str | Column, prefixes: Iterable[tuple[str, str]],
                    exact: Iterable[tuple[str, str]], otherwise: str) -> Column:
    """Label a code by case-sensitive prefix rules and exact rules, in the order given."""
    x = col(c)
    expr = None
    for code, label in exact:
        cond = x == code
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    for prefix, label in prefixes:
        cond = x.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Limit ``c`` to [lo, hi]; NULL stays NULL (``least``/``greatest`` alone skip NULLs)."""
    x = col(c)
    return F.when(x.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), x)))


def sorted_join(values: Column, sep: str) -> Column:
    """Sorted distinct strings of an array joined with ``sep``."""
    return F.array_join(F.array_sort(F.array_distinct(values)), sep)


def money_sum(c: str | Column) -> Column:
    """Sum of amounts in exact cents, so the total does not depend on row order."""
    return F.sum(col(c).cast("decimal(18,2)")).cast("double")


def money_avg(c: str | Column, scale: int | None = None) -> Column:
    """Mean of amounts on exact cents. With ``scale`` 2 it is rounded half up to the cent in
    integer arithmetic; otherwise the decimal mean is returned as a DOUBLE."""
    x = col(c)
    if scale == 2:
        cents = F.sum(F.round(x * 100).cast("long"))
        return (ratio_half_up(cents, F.count(x), 0) / F.lit(100.0)).cast("double")
    mean = F.avg(x.cast("decimal(18,2)"))
    return (F.round(mean, scale) if scale is not None else mean).cast("double")
