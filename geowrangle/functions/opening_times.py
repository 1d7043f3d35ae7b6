"""Opening-hours text as a weekly timetable."""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

DAYS = ("mo", "tu", "we", "th", "fr", "sa", "su")
MIDNIGHT = 24 * 60

_DAY = f"(?:{'|'.join(DAYS)})"
_DAYS = f"{_DAY}(?:-{_DAY})?(?:,{_DAY}(?:-{_DAY})?)*"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]|24:00"
_SPAN = f"(?:{_TIME})-(?:{_TIME})"
_RULE = re.compile(f"(?P<days>{_DAYS})?(?P<times>{_SPAN}(?:,{_SPAN})*)|(?P<closed>{_DAYS})off")


def _named_days(text: str) -> set[int]:
    days = set()
    for part in text.split(","):
        first, last = DAYS.index(part[:2]), DAYS.index(part[-2:])
        days |= {(first + n) % 7 for n in range((last - first) % 7 + 1)}
    return days


def _minutes(text: str) -> int:
    hours, minutes = text.split(":")
    return int(hours) * 60 + int(minutes)


@lru_cache(maxsize=10_000)
def read_week(value: str) -> list[list[int]] | None:
    """Open times as [day from 1, opens, closes], times past midnight on the next day; None if the text can't be read.

    Rules are separated by semicolons: days with times or ``off``, times for every
    day, or ``24/7``. A later rule replaces what earlier ones open on its days.
    ``PH off`` and empty rules say nothing about the week.
    """
    opened: dict[int, list[tuple[int, int]]] = {day: [] for day in range(7)}
    for rule in re.sub(r"\s", "", value).lower().split(";"):
        if rule in ("", "phoff"):
            continue
        found = _RULE.fullmatch("0:00-24:00" if rule == "24/7" else rule)
        if not found:
            return None
        spans = [tuple(map(_minutes, s.split("-"))) for s in (found["times"] or "").split(",") if s]
        named = found["days"] or found["closed"]
        for day in _named_days(named) if named else range(7):
            opened[day] = [(a, b if b > a else b + MIDNIGHT) for a, b in spans]
    week = []
    for day, spans in opened.items():
        for a, b in spans:
            week += [[(day + late) % 7 + 1, max(a - late * MIDNIGHT, 0), min(b - late * MIDNIGHT, MIDNIGHT)] for late in (0, 1)
                     if max(a - late * MIDNIGHT, 0) < min(b - late * MIDNIGHT, MIDNIGHT)]
    return week


@F.pandas_udf(ArrayType(ArrayType(IntegerType())))
def week_of(values: pd.Series) -> pd.Series:
    """:func:`read_week` of a column."""
    return values.map(read_week, na_action="ignore")
