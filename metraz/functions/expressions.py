"""Column expressions shared by the jobs.

Every function here returns a ``pyspark.sql.Column`` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metraz.functions.constants import (
    CITY_COUNTY_MIN_DIGITS,
    COLOUR_BAND_HIGH,
    COLOUR_BAND_LOW,
    COLOUR_BAND_MID,
    COLOUR_SMALL_SAMPLE,
    COLOUR_WORK_MID,
    PTI_HIGH,
    PTI_MID,
    RELIABILITY_HIGH_FROM,
    RELIABILITY_MEDIUM_FROM,
    SMALL_SAMPLE_BELOW,
    YEARS_OF_WORK_HIGH,
    YEARS_OF_WORK_LOW,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient that is null when either side is null or the divisor is 0."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den)


def growth(current: Column | str, base: Column | str, blank_as_zero: bool = True) -> Column:
    """``(current - base) / base`` with a missing current value counting as 0.

    Null when the base is missing or zero, so a missing current value
    against a known base gives -1. With ``blank_as_zero`` false a missing
    current value gives null instead.
    """
    if not blank_as_zero:
        return strict_growth(current, base)
    cur = F.coalesce(_col(current).cast("double"), F.lit(0.0))
    return safe_divide(cur - _col(base).cast("double"), base)


def strict_growth(current: Column | str, base: Column | str) -> Column:
    """``(current - base) / base`` that stays null when either side is missing."""
    return safe_divide(_col(current).cast("double") - _col(base).cast("double"), base)


def trimmed_or_null(c: Column | str) -> Column:
    """Trim surrounding spaces; an empty result becomes null."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def capitalize_first(c: Column | str) -> Column:
    """First character upper case, the rest lower case (Unicode-aware)."""
    s = _col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def voivodeship_code(code: Column | str) -> Column:
    """Characters 3-4 of a 12-character territory code."""
    return F.substring(_col(code), 3, 2)


def subregion_code(code: Column | str) -> Column:
    """Characters 1-7 of a territory code."""
    return F.substring(_col(code), 1, 7)


def county_digits(code: Column | str) -> Column:
    """Characters 8-9 of a territory code: the county number in its subregion."""
    return F.substring(_col(code), 8, 2)


def county_type(code: Column | str) -> Column:
    """'city' when the county number is at least 61, else 'rural'."""
    digits = county_digits(code).try_cast("int")
    return F.when(digits >= CITY_COUNTY_MIN_DIGITS, F.lit("city")).otherwise(F.lit("rural"))


def level_name(level: Column | str) -> Column:
    """Name of a territorial level: 4 subregion, 5 county, anything else other."""
    lv = _col(level)
    return (F.when(lv == 4, F.lit("subregion"))
            .when(lv == 5, F.lit("county"))
            .otherwise(F.lit("other")))


def reliability_sk(dwellings_sold: Column | str) -> Column:
    """Reliability band key from the uncast number of sales.

    Null is 1 (unknown), below 10 is 2 (low, zero included), below 50 is 3
    (medium), otherwise 4 (high).
    """
    s = _col(dwellings_sold)
    return (F.when(s.isNull(), F.lit(1))
            .when(s < RELIABILITY_MEDIUM_FROM, F.lit(2))
            .when(s < RELIABILITY_HIGH_FROM, F.lit(3))
            .otherwise(F.lit(4)))


def small_sample_flag(dwellings_sold: Column | str) -> Column:
    """1 when the number of sales is known and below 10, else 0."""
    s = _col(dwellings_sold)
    return F.when(s.isNotNull() & (s < SMALL_SAMPLE_BELOW), F.lit(1)).otherwise(F.lit(0))


def pti_colour(payment_to_income: Column | str, blank_as_zero: bool = True) -> Column:
    """Burden colour of a payment-to-income ratio.

    Above 0.50 red, above 0.35 orange, otherwise green. A missing ratio
    counts as 0 (green) unless ``blank_as_zero`` is false, when it stays null.
    """
    r = _col(payment_to_income)
    if blank_as_zero:
        r = F.coalesce(r, F.lit(0.0))
    colour = (F.when(r > PTI_HIGH, F.lit(COLOUR_BAND_HIGH))
              .when(r > PTI_MID, F.lit(COLOUR_BAND_MID))
              .otherwise(F.lit(COLOUR_BAND_LOW)))
    return colour if blank_as_zero else F.when(r.isNotNull(), colour)


def rank_colour(small_sample: Column | str, years_of_work: Column | str,
                blank_as_zero: bool = True) -> Column:
    """Colour used to rank counties: small sample first, then years of work bands."""
    yow = _col(years_of_work)
    if blank_as_zero:
        yow = F.coalesce(yow, F.lit(0.0))
    colour = (F.when(_col(small_sample) == 1, F.lit(COLOUR_SMALL_SAMPLE))
              .when(yow > YEARS_OF_WORK_HIGH, F.lit(COLOUR_BAND_HIGH))
              .when(yow < YEARS_OF_WORK_LOW, F.lit(COLOUR_BAND_LOW))
              .otherwise(F.lit(COLOUR_WORK_MID)))
    if blank_as_zero:
        return colour
    return F.when((_col(small_sample) == 1) | yow.isNotNull(), colour)


def monthly_payment(loan: Column | str, annual_rate: Column | str,
                    margin: Column | str, years: Column | str) -> Column:
    """Annuity instalment of a loan.

    With ``r = (annual_rate + margin) / 12`` and ``n = 12 * years``:
    ``loan * r / (1 - (1 + r) ** -n)`` when ``r > 0``, else ``loan / n``.
    Nulls propagate; a zero term gives null.
    """
    r = (_col(annual_rate).cast("double") + _col(margin).cast("double")) / F.lit(12.0)
    n = _col(years).cast("double") * F.lit(12.0)
    annuity = safe_divide(_col(loan).cast("double") * r,
                          F.lit(1.0) - F.pow(F.lit(1.0) + r, -n))
    return F.when(r > 0, annuity).when(r.isNotNull(), safe_divide(loan, n))


def date_sk_of_year(year: Column | str) -> Column:
    """Calendar key of 31 December of a year, as the integer yyyymmdd; null for a year too large for one."""
    return F.try_add(F.try_multiply(_col(year).cast("int"), F.lit(10000)), F.lit(1231))


def year_of_date_sk(date_sk: Column | str) -> Column:
    """Year of a yyyymmdd calendar key."""
    return F.floor(_col(date_sk) / F.lit(10000)).cast("int")


def normalized_text(c: Column | str) -> Column:
    """Text as compared by dimension history: null as empty, trailing spaces removed."""
    return F.rtrim(F.coalesce(_col(c), F.lit("")))


def single_value(c: Column | str, default: Column | None = None) -> Column:
    """Aggregate: the column's value when every row of the group has the same one, else ``default``."""
    col = _col(c)
    return F.when(F.min(col) == F.max(col), F.max(col)).otherwise(default if default is not None else F.lit(None))
