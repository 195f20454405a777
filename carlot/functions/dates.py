"""Run dates and the year/month/day partition columns derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_run_date(value) -> dt.date:
    """Accept a ``date`` or a ``YYYY-MM-DD`` string; reject anything that is not a calendar day.

    Parsing before use means ``2024-2-1`` and ``2024-02-01`` name the same
    partition and ``2024-02-31`` fails here instead of writing a bogus folder.
    """
    if isinstance(value, dt.datetime):
        raise ValueError(f"run date must be a day, not a timestamp: {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str):
        raise ValueError(f"run date must be a date or YYYY-MM-DD text: {value!r}")
    parts = value.strip().split("-")
    if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[0]) != 4:
        raise ValueError(f"run date is not YYYY-MM-DD: {value!r}")
    try:
        return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError as exc:
        raise ValueError(f"run date is not a calendar day: {value!r}") from exc


def date_range(start, end) -> list[dt.date]:
    """Every calendar day from ``start`` to ``end``, both included."""
    first, last = parse_run_date(start), parse_run_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def part_names(prefix: str = "") -> tuple[str, str, str]:
    """Names of the three date parts, plain (``year``) or prefixed (``review_year``)."""
    return (f"{prefix}year", f"{prefix}month", f"{prefix}day")


def stamp_load_date(df: DataFrame, load_date, prefix: str = "") -> DataFrame:
    """Add the run date as three constant integer columns."""
    day = parse_run_date(load_date)
    y, m, d = part_names(prefix)
    return df.withColumns({y: F.lit(day.year), m: F.lit(day.month), d: F.lit(day.day)})


def split_date(date_col: Column, prefix: str = "") -> dict[str, Column]:
    """Year, month and day columns of a date column, as integers."""
    y, m, d = part_names(prefix)
    return {y: F.year(date_col), m: F.month(date_col), d: F.dayofmonth(date_col)}


def parts_to_date(prefix: str = "") -> Column:
    """The date that three integer part columns spell."""
    y, m, d = part_names(prefix)
    return F.make_date(F.col(y), F.col(m), F.col(d))
