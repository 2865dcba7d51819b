"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DEC0 = DecimalType(38, 0)

# Status codes of the pipeline tables: '5' marks a soft-deleted row.
DELETED = "5"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: str | Column, den: str | Column, scale: int = 2, factor: int = 1) -> Column:
    """factor*num/den rounded half away from zero to ``scale`` decimals, exactly.

    Inputs are integer-valued. The quotient is formed in decimal(38,0)
    arithmetic, so no floating point rounding enters: the result is
    floor((2*|f*n|*10^s + |d|) / (2*|d|)) with the sign of n/d. NULL when den is
    0 or either input is NULL. Returns decimal(38, scale).
    """
    n = col_of(num).cast(DEC0) * F.lit(factor)
    d = col_of(den).cast(DEC0)
    d_safe = F.when(d != 0, F.abs(d))
    big_n = F.abs(n) * F.lit(2 * 10**scale) + d_safe
    big_d = d_safe * F.lit(2)
    q = ((big_n - big_n % big_d) / big_d).cast(DEC0)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed / F.lit(10**scale)).cast(DecimalType(38, scale))


def pct(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """100*num/den, rounded half away from zero; NULL when den is 0."""
    return round_ratio(num, den, scale=scale, factor=100)


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round a double half away from zero to ``scale`` decimals, as decimal(38, scale)."""
    return F.round(col_of(c), scale).cast(DecimalType(38, scale))


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole microseconds from ``earlier`` to ``later`` (bigint, may be negative)."""
    return F.timestamp_diff("MICROSECOND", col_of(earlier), col_of(later))


def secs_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double; NULL if either is NULL."""
    return micros_between(later, earlier) / F.lit(1_000_000.0)


def ladder(rungs: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """First matching (condition, label), else ``default``: a CASE WHEN ladder."""
    expr = None
    for cond, label in rungs:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def live(df: DataFrame, status: str = "status") -> DataFrame:
    """Rows that are not soft-deleted. Three-valued: a NULL status is not live."""
    return df.filter(F.col(status) != F.lit(DELETED))


def top_per(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int | None,
            rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows per ``by`` group in ``order``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so at most k rows per group and map task cross the network; a hot
    group therefore never lands whole in one task. ``k=None`` keeps all rows.
    """
    if k is None and rank_col is None:
        return df
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        out = out.filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def top_global(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of the whole frame: ORDER BY ... LIMIT k (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def first_chars(c: str | Column, n: int) -> Column:
    return F.substring(col_of(c), 1, n)


def any_like(c: str | Column, patterns: Iterable[str]) -> Column:
    """OR of LIKE predicates."""
    out = None
    for p in patterns:
        term = col_of(c).like(p)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def any_contains(c: str | Column, words: Iterable[str]) -> Column:
    """True when the text contains any of ``words`` (case-sensitive substring)."""
    out = None
    for w in words:
        term = col_of(c).contains(w)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def trimmed_int(c: str | Column) -> Column:
    """Integer value of a text setting with surrounding blanks removed; NULL if not an integer.

    Only an optional sign and digits count; values outside the int range are NULL.
    """
    t = F.trim(col_of(c))
    big = F.when(t.rlike(r"^[+-]?0*[0-9]{1,12}$"), t.cast(DEC0))
    return F.when((big >= F.lit(-2147483648)) & (big <= F.lit(2147483647)), big.cast("int"))
