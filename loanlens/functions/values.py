"""Column-level value rewrites shared by the cleaning steps and the profiles.

Every helper is a built-in Spark expression, so it stays inside whole-stage
code generation, and every conversion uses ``try_cast`` so results are the
same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.schemas import MONEY_TEXT


MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A number as decimal(18,2); NULL, NaN and out-of-range values become NULL."""
    return col(c).try_cast(MONEY_TEXT)


def money_text(c: str | Column) -> Column:
    """A number written with exactly two decimals (72000 -> '72000.00')."""
    return money(c).cast("string")


def digits_to_int(c: str | Column) -> Column:
    """Keep only the digits of a text and read them as an int.

    '10+ years' -> 10, '< 1 year' -> 1, 'n/a' or '' -> NULL.
    """
    return F.regexp_replace(col(c), r"\D", "").try_cast("int")


def term_years(c: str | Column) -> Column:
    """Loan term text in months to whole years, truncated (' 36 months' -> 3)."""
    return (digits_to_int(c) / F.lit(12)).try_cast("int")


def truncated_count(c: str | Column, missing_as_zero: bool) -> Column:
    """A count held as a double, truncated toward zero to int (2.7 -> 2, -1.5 -> -1).

    NULL and NaN give 0 when ``missing_as_zero`` and NULL otherwise.
    """
    value = col(c).try_cast("int")
    return F.coalesce(value, F.lit(0)) if missing_as_zero else value


def above_zero(c: str | Column) -> Column:
    """``c > 0`` where NULL and NaN count as not above zero.

    Spark orders NaN above every number, so the NaN guard is needed.
    """
    c = col(c)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def is_numeric_zero(c: str | Column) -> Column:
    """True when a text reads as a number equal to zero ('0', '0.0'); else False."""
    return F.coalesce(col(c).try_cast("double") == 0, F.lit(False))


def normalize_state(c: str | Column) -> Column:
    """A state code longer than two characters becomes 'NA'; others, NULL included, stay."""
    c = col(c)
    return F.when(F.length(c) > 2, F.lit("NA")).otherwise(c)


def is_charged_off(status: str | Column) -> Column:
    """Whether a loan status says the loan was charged off, in any case."""
    return F.coalesce(F.lower(col(status)).contains("charged off"), F.lit(False))


def is_fully_paid(status: str | Column) -> Column:
    """Whether a loan status says the loan was fully paid, in any case."""
    return F.coalesce(F.lower(col(status)).contains("fully paid"), F.lit(False))


def month_number(c: str | Column) -> Column:
    """Months since year 0 of a text of exactly the form 'Jan-2019'; any other text gives NULL."""
    text = col(c)
    place = F.array_position(F.array(*map(F.lit, MONTHS)), F.left(text, F.lit(3))).cast("int")
    return F.when(text.rlike(r"^[A-Z][a-z]{2}-[0-9]{4}\z") & (place > 0),
                  F.right(text, F.lit(4)).try_cast("int") * 12 + place - 1)


def issue_year(issue_date: str | Column) -> Column:
    """The year of a 'Mon-YYYY' issue month as int; other text gives NULL."""
    text = col(issue_date)
    digits = F.regexp_extract(text, r"^[^-]*-(\d+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def has_values(df: DataFrame, columns: Iterable[str]) -> Column:
    """True when none of ``columns`` is NULL, or NaN for floating columns."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    conditions = []
    for name in columns:
        cond = F.col(name).isNotNull()
        if name in floating:
            cond = cond & ~F.isnan(F.col(name))
        conditions.append(cond)
    result = conditions[0]
    for cond in conditions[1:]:
        result = result & cond
    return result
