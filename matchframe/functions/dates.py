"""Dates from free text: 'day month year' with English month names, or ISO."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# English month names and their abbreviations, with month numbers.
MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7, "aug": 8,
    "sep": 9, "sept": 9, "oct": 10, "nov": 11, "dec": 12,
}

_MONTH_ALT = "|".join(sorted(MONTHS, key=len, reverse=True))
DAY_MONTH_YEAR = r"(?i)(?<![0-9])([0-9]{1,2})\s+(" + _MONTH_ALT + r")\.?\s+([0-9]{4})(?![0-9])"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _month_map() -> Column:
    return F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])


def iso_date(c: Column) -> Column:
    """A real yyyy-mm-dd date (the whole trimmed text), else null."""
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def extract_match_date(c: Column) -> Column:
    """First 'day month year' in the text, else a valid ISO date, else null."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    found = F.regexp_extract(t, DAY_MONTH_YEAR, 0) != ""
    day = F.regexp_extract(t, DAY_MONTH_YEAR, 1)
    month = F.try_element_at(_month_map(), F.lower(F.regexp_extract(t, DAY_MONTH_YEAR, 2)))
    year = F.regexp_extract(t, DAY_MONTH_YEAR, 3)
    return F.when(found, _ymd(year, month, day)).otherwise(iso_date(t))
