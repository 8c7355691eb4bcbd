"""Column expressions: field access, integer parsing, code labels, rounding.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas

# Optional minus sign followed by digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text: str | Column) -> Column:
    """Text to a 64-bit integer: null when empty, malformed or out of range."""
    t = col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_int(text: str | Column) -> Column:
    """Text to a 32-bit integer: null when empty, malformed or out of range."""
    t = col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def empty_or(text: str | Column, valid: Column) -> Column:
    """True when a text field is empty or satisfies ``valid``."""
    return (col(text) == "") | F.coalesce(valid, F.lit(False))


def code_label(c: str | Column, mapping: Iterable[tuple[object, str]]) -> Column:
    """Name a code with a chained CASE; unknown codes give null."""
    expr = None
    for code, label in mapping:
        cond = col(c) == F.lit(code)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_band(age_range: str | Column) -> Column:
    """Band 1..7 of an age code; 7 and 8 share band 7; others are null."""
    a = col(age_range)
    return (F.when(a.between(1, 6), a)
            .when(a.isin(7, 8), F.lit(7))
            .cast("int"))


def age_band_label(band: str | Column) -> Column:
    return code_label(band, [(b, label) for b, label, _ in schemas.AGE_BANDS])


def gender_group(gender: str | Column) -> Column:
    """'male', 'female' or 'unknown' (code 2, null or no profile)."""
    g = col(gender)
    return F.when(g == 1, "male").when(g == 0, "female").otherwise("unknown")


def share_pct(n: str | Column, total: str | Column) -> Column:
    """100 × n ÷ total, rounded half up to two decimals from the exact ratio.

    Computed in integer arithmetic — floor((20000·n + total) / (2·total)) is
    round-half-up of 10000·n/total — so no floating-point error can move a
    value across a rounding boundary. Null when total is 0 or null.
    """
    n, total = col(n).cast("bigint"), col(total).cast("bigint")
    hundredths = int_div(F.lit(20000) * n + total, F.lit(2) * total)
    return F.when(total > 0, hundredths / F.lit(100.0)).cast("double")


def int_div(a: Column, b: Column) -> Column:
    """Floor of a ÷ b for integers, computed exactly (b > 0)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def round_half_up(c: str | Column, digits: int = 0) -> Column:
    """Round half up (not half to even), as Spark's ``round`` does."""
    return F.round(col(c), digits)


def ratio(n: str | Column, d: str | Column) -> Column:
    """n ÷ d as a double, null when d is 0 or null."""
    return F.try_divide(col(n).cast("double"), col(d).cast("double"))


def fixed(c: str | Column, digits: int) -> Column:
    """Print a number with a fixed number of decimals; null prints as NaN."""
    return F.when(col(c).isNull(), F.lit("NaN")).otherwise(
        F.format_string(f"%.{digits}f", col(c)))


def literal_rows(spark, columns: Sequence[str], rows: Iterable[Sequence[object]]) -> DataFrame:
    """A small fixed table built from literals inside the plan (no job runs
    to ship Python objects), for segment lists and similar lookups."""
    structs = [F.struct(*[F.lit(v).alias(c) for c, v in zip(columns, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
