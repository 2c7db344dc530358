"""SQL expressions for date arithmetic and strict date parsing. Invalid input parses to null instead of raising."""

from __future__ import annotations


def day_month_year(column: str) -> str:
    """Parse a day-first date such as `01/02/2020` or `1/2/2020`; null for other formats and invalid dates.

    The first branch is a fast path that handles nearly all records in half the time of a regex or date
    formatter. It validates only the characters that the cast parses leniently.
    """
    day_suffixes = ", ".join(f"'{digit}/'" for digit in range(10))
    return rf"""CASE
        WHEN octet_length({column}) = 10 AND substr({column}, 6, 2) IN ('/2', '/1')
            AND substr({column}, 2, 2) IN ({day_suffixes}) THEN try_cast(
            concat(substr({column}, 7, 4), '-', substr({column}, 4, 2), '-', substr({column}, 1, 2)) AS date)
        WHEN {column} RLIKE r'^\d\d?/\d\d?/(?!0000)\d\d\d\d\z' THEN try_cast(
            array_join(reverse(split({column}, '/')), '-') AS date)
    END"""


def day_month_name_year(column: str) -> str:
    """Parse a date such as `05mar2015`, case-insensitively; null for other formats and invalid dates."""
    return rf"""CASE WHEN {column} RLIKE r'^\d\d[A-Za-z]{{3}}(?!0000)\d\d\d\d\z'
        THEN try_to_date({column}, 'ddMMMyyyy') END"""


def from_stata_date(column: str) -> str:
    """Convert days since the Stata epoch (1960-01-01) to a date; null outside the years 1 to 9999."""
    days = f"try_cast(try_cast({column} AS double) AS int)"
    return f"CASE WHEN {days} >= -715509 AND {days} <= 2936549 THEN date_add(date'1960-01-01', {days}) END"


def subtract_years(column: str, years: int) -> str:
    """Subtract `years` calendar years from a date; 29 February becomes the 28th in non-leap years."""
    return f"add_months({column}, {-12 * years})"
