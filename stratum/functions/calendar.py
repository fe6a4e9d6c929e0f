"""Calendar helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: Column | str) -> Column:
    """A date literal from ISO text, or the column unchanged."""
    return F.to_date(F.lit(value)) if isinstance(value, str) else value


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def calendar_months(start: Column, end: Column) -> Column:
    """Whole calendar months: year difference times 12 plus month difference."""
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def whole_years(birth: Column, as_of: Column) -> Column:
    """Completed years of age at ``as_of`` (the birthday itself counts)."""
    years = F.year(as_of) - F.year(birth)
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
