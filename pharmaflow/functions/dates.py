"""Calendar and fiscal periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fiscal_year(d: Column, start_month: int = 10) -> Column:
    """Federal fiscal year: begins on the first of ``start_month`` and is named for the year it ends in."""
    return F.year(F.add_months(d, 13 - start_month))


def fiscal_quarter(d: Column, start_month: int = 10) -> Column:
    """Quarter 1-4 within the fiscal year of ``fiscal_year``."""
    return F.quarter(F.add_months(d, 13 - start_month))


def fiscal_year_quarters(fy: int) -> list[str]:
    """The four calendar quarters ``YYYYQn`` of federal fiscal year ``fy``: Q4 of fy-1, Q1-Q3 of fy."""
    return [f"{fy - 1}Q4", f"{fy}Q1", f"{fy}Q2", f"{fy}Q3"]
