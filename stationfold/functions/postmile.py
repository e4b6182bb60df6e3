"""Postmile expressions.

A postmile locates a station along its route. The snapshot's State_PM text has
an optional letter prefix (such as ``R`` for a realigned segment) and a number;
the stored form keeps the prefix and the number rounded to three places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**27 + 1, the splitting constant of Dekker's exact product for doubles.
_DEKKER_SPLIT = 134217729.0


def _round_thousandths_like_c(x: Column) -> Column:
    """Round a double to an integer count of thousandths as C's ``%.3f`` does.

    ``%.3f`` rounds the exact binary value of the double. ``x * 1000`` in
    floating point can land exactly on a half even when the exact product lies
    just above or below it, so on such ties the exact rounding error of the
    product (Dekker's two-product) decides the direction; true ties go to even.
    """
    p = x * F.lit(1000.0)
    t = x * F.lit(_DEKKER_SPLIT)
    hi = t - (t - x)
    err = (hi * F.lit(1000.0) - p) + (x - hi) * F.lit(1000.0)
    on_half = (p - F.floor(p)) == F.lit(0.5)
    rounded = (
        F.when(on_half & (err > 0), F.ceil(p))
        .when(on_half & (err < 0), F.floor(p))
        .otherwise(F.rint(p))
    )
    return rounded.cast("long")


def trim_postmile(state_pm: Column) -> Column:
    """Stored postmile text from the snapshot's State_PM field.

    Keeps the leading non-digit prefix (a dot directly before the first digit
    belongs to the number), rounds the leading numeral to three decimals from its
    exact binary value, and strips trailing zeros while keeping the point:
    ``10`` gives ``10.``, ``12.5L`` gives ``12.5``, ``.415`` gives ``0.415``,
    ``R.5`` gives ``R0.5``, ``R12.3456789`` gives ``R12.346``. Text without any
    digit gives ``0.``; NULL stays NULL.
    """
    raw_prefix = F.regexp_extract(state_pm, r"^([^0-9]*)", 1)
    prefix = F.regexp_replace(raw_prefix, r"\.$", "")
    numeral = F.regexp_extract(state_pm, r"^[^0-9]*?(\.[0-9]+|[0-9]+(?:\.[0-9]*)?)", 1)
    thousandths = _round_thousandths_like_c(numeral.try_cast("double"))
    digits = F.concat(
        (thousandths / 1000).cast("long").cast("string"),
        F.lit("."),
        F.lpad((thousandths % 1000).cast("string"), 3, "0"),
    )
    number = F.regexp_replace(digits, r"0+$", "")
    has_digit = state_pm.rlike("[0-9]")
    return F.when(state_pm.isNull(), F.lit(None).cast("string")).when(
        ~has_digit, F.lit("0.")
    ).otherwise(F.concat(prefix, number))


def with_trimmed_postmile(df: DataFrame, source: str, target: str) -> DataFrame:
    """``df`` plus ``target``, :func:`trim_postmile` of ``source``, computed in staged projections.

    The rounding refers to the numeral several times; staging it keeps each
    intermediate a column evaluated once per row, so the whole projection stays
    small enough for generated code.
    """
    cols = df.columns
    state_pm = F.col(source)
    staged = df.select(
        *cols,
        F.regexp_replace(F.regexp_extract(state_pm, r"^([^0-9]*)", 1), r"\.$", "").alias("_pm_prefix"),
        F.regexp_extract(state_pm, r"^[^0-9]*?(\.[0-9]+|[0-9]+(?:\.[0-9]*)?)", 1).try_cast("double").alias("_pm_x"),
    )
    staged = staged.select(
        "*",
        (F.col("_pm_x") * F.lit(1000.0)).alias("_pm_p"),
        (F.col("_pm_x") * F.lit(_DEKKER_SPLIT)).alias("_pm_t"),
    )
    staged = staged.select("*", (F.col("_pm_t") - (F.col("_pm_t") - F.col("_pm_x"))).alias("_pm_hi"))
    x, p, hi = F.col("_pm_x"), F.col("_pm_p"), F.col("_pm_hi")
    staged = staged.select(
        "*",
        ((hi * F.lit(1000.0) - p) + (x - hi) * F.lit(1000.0)).alias("_pm_err"),
        ((p - F.floor(p)) == F.lit(0.5)).alias("_pm_half"),
    )
    half, err = F.col("_pm_half"), F.col("_pm_err")
    staged = staged.select(
        "*",
        F.when(half & (err > 0), F.ceil(p)).when(half & (err < 0), F.floor(p)).otherwise(F.rint(p)).try_cast("decimal(38,0)").cast("string").alias("_pm_k"),
    )
    # Thousandths as text, so that garbled numbers of any length stay numbers.
    k = F.lpad("_pm_k", F.greatest(F.length("_pm_k"), F.lit(4)), F.lit("0"))
    number = F.regexp_replace(F.regexp_replace(k, r"(...)$", r".$1"), r"0+$", "")
    trimmed = (
        F.when(state_pm.isNull(), F.lit(None).cast("string"))
        .when(~state_pm.rlike("[0-9]"), F.lit("0."))
        .otherwise(F.concat(F.col("_pm_prefix"), number))
    )
    return staged.select(*cols, trimmed.alias(target))


def postmile_numeric(cal_pm: Column) -> Column:
    """Numeric postmile: drop every character but digits, ``.`` and ``^``, then read it.

    Text that does not parse afterwards (such as ``.`` alone) gives NULL.
    """
    return F.regexp_replace(cal_pm, r"[^0-9.^]", "").try_cast("decimal(12,3)")


def travel_order_postmile(freeway_dir: Column, abs_pm: Column) -> Column:
    """A key that rises in the direction of travel: ``abs_pm`` heading N or E, else its negation."""
    return F.when(freeway_dir.isin("N", "E"), abs_pm).otherwise(-abs_pm)
