"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A US date as exported: month and day of one or two digits, a four-digit
# year, and nothing else in the string, not even spaces.
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"


def parse_us_date(text: Column) -> Column:
    """``M/d/yyyy`` text -> DATE; NULL unless the text is exactly such a date.

    The shape check rejects ISO dates, padding and empty strings; the strict
    parser rejects days that do not exist, such as 2/30/2014.
    """
    return F.when(text.rlike(US_DATE_SHAPE), F.try_to_date(text, US_DATE_FORMAT))


def calendar_parts(date: Column, parts: dict[str, str]) -> dict[str, Column]:
    """Named calendar parts of ``date``.

    ``parts`` maps an output name to one of ``year``, ``month``, ``day``,
    ``weekday`` (1 = Sunday ... 7 = Saturday) and ``iso_week``.
    """
    makers = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "weekday": F.dayofweek,
        "iso_week": F.weekofyear,
    }
    return {name: makers[part](date) for name, part in parts.items()}
