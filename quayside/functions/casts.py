"""Safe conversions from landing text to typed values.

The typed load never rejects a row for a bad value: the value becomes null
and the row stays (``try_money``, ``try_date``).  The cleaning step is the
opposite: its date conversion is strict and one bad value fails the job
(``strict_iso_date``).  Only the space character U+0020 is trimmed; a tab or
a no-break space is data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.spec import MONEY_PRECISION, MONEY_SCALE

# Plain decimal text: optional sign, digits with an optional point and
# fraction, or a point and fraction.  Commas, currency signs, exponents,
# NaN and embedded tabs do not match.
MONEY_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Accepted date layouts: (guard pattern, Spark datetime pattern).  The guard
# pins the digit counts; the pattern then rejects impossible calendar dates.
DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)
ISO_DATE_PATTERN = DATE_FORMATS[0][0]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces (tabs and other blanks stay)."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True for a non-null value that is empty after trimming spaces."""
    c = _col(c)
    return c.isNotNull() & (trim_spaces(c) == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces and turn the empty result into null."""
    return F.nullif(trim_spaces(c), F.lit(""))


def try_money(c: Column | str, precision: int = MONEY_PRECISION,
              scale: int = MONEY_SCALE) -> Column:
    """Safe money conversion to ``decimal(precision, scale)``.

    Trimmed text must be plain decimal text; it is rounded half away from zero
    to ``scale`` places and becomes null when the rounded value needs more
    integer digits than the type holds.  Anything else is null.
    """
    t = blank_to_null(c)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def _real_date(t: Column, guard: str, fmt: str) -> Column:
    parsed = F.try_to_date(t, fmt)
    # Year zero is not a calendar year; Spark's proleptic parser accepts it.
    return F.when(t.rlike(guard) & (F.year(parsed) >= 1), parsed)


def try_date(c: Column | str, formats: tuple[tuple[str, str], ...] = DATE_FORMATS) -> Column:
    """Safe date conversion: the first accepted layout that yields a real date."""
    t = blank_to_null(c)
    return F.coalesce(*[_real_date(t, guard, fmt) for guard, fmt in formats])


def _is_missing_for_strict(c: Column) -> Column:
    t = trim_spaces(c)
    return c.isNull() | (t == F.lit("")) | (t == F.lit("NULL"))


def strict_iso_date_fails(c: Column | str) -> Column:
    """True where the strict ``yyyy-MM-dd`` conversion of the cleaning step fails.

    After trimming spaces, null, empty and the word ``NULL`` are missing and
    pass; every other value must be a real ``yyyy-MM-dd`` date.
    """
    c = _col(c)
    t = trim_spaces(c)
    ok = _real_date(t, ISO_DATE_PATTERN, "yyyy-MM-dd").isNotNull()
    return ~_is_missing_for_strict(c) & ~F.coalesce(ok, F.lit(False))


def strict_iso_date(c: Column | str) -> Column:
    """Strict conversion: missing values become null, a bad value raises.

    ``raise_error`` makes the whole job fail on the first bad value, the
    behaviour of a strict parser, without collecting anything to the driver.
    """
    c = _col(c)
    t = trim_spaces(c)
    parsed = _real_date(t, ISO_DATE_PATTERN, "yyyy-MM-dd")
    return (F.when(_is_missing_for_strict(c), F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit("strict date conversion failed: "),
                                              c)).cast("date")))


def number_text(c: Column | str) -> Column:
    """A double as text without an exponent, with a digit on each side of the point.

    It has the fewest digits that read back as the same number: 15 always do for a
    number that was written with as many, and few numbers need 17.  Infinite
    numbers are ``inf`` and ``-inf``.
    """
    c = _col(c)
    short = [F.format_string(f"%.{digits - 1}e", c) for digits in (15, 16)]
    text = F.when(short[0].try_cast("double") == c, short[0]).when(short[1].try_cast("double") == c, short[1]).otherwise(c.cast("string"))
    parts = F.regexp_extract_all(F.lower(text), F.lit(r"-?[0-9]+"), F.lit(0))  # whole digit, fraction, exponent
    whole = F.replace(F.get(parts, F.lit(0)), F.lit("-"), F.lit(""))
    digits = F.concat(whole, F.get(parts, F.lit(1)))
    before = F.length(whole) + F.coalesce(F.get(parts, F.lit(2)).cast("int"), F.lit(0))
    plain = (F.when(before <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -before), digits))
             .otherwise(F.concat(F.rpad(F.substring(digits, F.lit(1), before), before, F.lit("0")), F.lit("."),
                                 F.substring(digits, before + 1, F.length(digits)), F.lit("0"))))
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return (F.when(F.isnan(c), "nan").when(F.abs(c) == float("inf"), F.concat(sign, F.lit("inf")))
            .otherwise(F.concat(sign, F.regexp_replace(plain, r"(\.[0-9]+?)0+$", "$1"))))
