"""Column functions that type raw text the way the source files give it.

Every parser returns NULL instead of raising, so a bad field never fails a
job; callers decide whether a NULL means "quarantine", "zero" or "skip".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field integer text: optional minus sign, then digits only.
INTEGER_TEXT = r"^-?[0-9]+$"
# Plain decimal text such as 12, -3.5 or .5 (no exponent, no NaN, no infinity).
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Date layouts used by the inputs.
ISO_DATE = "yyyy-MM-dd"
US_DATE = "M/d/yyyy"
COMPACT_DATE = "yyyyMMdd"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_commas(c: Column | str) -> Column:
    """Remove every thousands separator."""
    return F.regexp_replace(_col(c), ",", "")


def parse_int(c: Column | str, commas: bool = True) -> Column:
    """Integer text to bigint; NULL for empty, 'NaN', 'n/a', decimals or overflow."""
    text = strip_commas(c) if commas else _col(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_int_or_zero(c: Column | str) -> Column:
    """As parse_int, with anything unparseable counted as 0."""
    return F.coalesce(parse_int(c), F.lit(0).cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal text to double; NULL for markers such as 'NR' and for NaN."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """'yyyy-MM-dd' text to a date; NULL for 'unknown', malformed or impossible dates."""
    text = _col(c)
    # With the layout checked first, a plain cast is a strict parse (and
    # faster than a pattern-based one); impossible dates such as 02-30 give NULL.
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def parse_us_date(c: Column | str) -> Column:
    """'M/d/yyyy' text (month and day may be zero-padded) to a date."""
    return F.try_to_date(_col(c), US_DATE)


def us_date_texts(days: list[dt.date]) -> list[str]:
    """Every way to write the given dates as 'M/d/yyyy', with month and day zero-padded or not.

    A filter on these texts reaches the Parquet reader; one on the parsed date can't.
    """
    return [f"{m}/{d}/{day:%Y}" for day in days for m in sorted({f"{day.month}", f"{day:%m}"}) for d in sorted({f"{day.day}", f"{day:%d}"})]


def parse_compact_date(c: Column | str) -> Column:
    """'yyyyMMdd' text to a date; '2O1O0101' and other typos give NULL."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, COMPACT_DATE))


def text_before(c: Column | str, marker: str) -> Column:
    """Text before the first occurrence of marker, or all of it when absent."""
    return F.substring_index(_col(c), marker, 1)


def country_from_file(c: Column | str) -> Column:
    """Entity code from a per-country file name: the part before the first dot, upper-cased."""
    return F.upper(F.substring_index(_col(c), ".", 1))


def strip_trailing_word(c: Column | str, words: list[str]) -> Column:
    """Remove one trailing word from the list (each given with its leading space)."""
    pattern = "(" + "|".join(words) + ")$"
    return F.regexp_replace(_col(c), pattern, "")
