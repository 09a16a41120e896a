"""Run parameters of a cohort refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Display labels of the gender codes; any other code falls back to
# Python's str.capitalize() of the code.
GENDER_LABELS = {"f": "Female", "m": "Male"}


def gender_label(code: str) -> str:
    """Display label for a gender code: 'f' -> 'Female', 'm' -> 'Male', else capitalised."""
    return GENDER_LABELS.get(code, code.capitalize())


@dataclass(frozen=True)
class Cohort:
    """Cohort criteria of one refresh run.

    ``gender`` and ``country`` are exact, case-sensitive matches; the three
    thresholds are strict lower bounds. The defaults are those of the daily
    scheduled run.
    """

    gender: str = "f"
    age_min: float = 30.0
    country: str = "US"
    education_min: float = 6.0
    raw_score_min: float = 300.0

    @property
    def label(self) -> str:
        return gender_label(self.gender)

    def replace(self, **changes) -> "Cohort":
        values = {**self.__dict__, **changes}
        return Cohort(**values)


DEFAULT_COHORT = Cohort()

# Execution date used by the reports over a refreshed table.
DEFAULT_EXECUTION_DATE = dt.date(2026, 1, 15)


def parse_day(day: "str | dt.date") -> dt.date:
    """Validate an execution date given as a date or as 'YYYY-MM-DD' text."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    parsed = dt.datetime.strptime(day, "%Y-%m-%d").date()
    if parsed.isoformat() != day:
        raise ValueError(f"execution date must be written YYYY-MM-DD: {day!r}")
    return parsed
