"""The options that a scheduler passes to a load."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from datetime import date, datetime, time

_JSON_TYPES = {
    "force_initial_load": bool,
    "max_records": int,
    "initial_lookback_days": int,
    "test_end_date": str,
}


class InvalidOptions(ValueError):
    """Raised when load options fail validation, before any data is loaded."""


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a single run.

    force_initial_load: ignore the saved cursor and reload the full lookback window.
    max_records: maximum number of records to fetch, oldest first; None for no limit.
    initial_lookback_days: length of the lookback window for an initial load.
    test_end_date: override the run time with 23:59:59 on this date.
    """

    force_initial_load: bool = False
    max_records: int | None = 10_000
    initial_lookback_days: int = 365
    test_end_date: date | None = None

    def __post_init__(self) -> None:
        if min(self.max_records or 0, self.initial_lookback_days) < 0:
            raise InvalidOptions(
                "max_records and initial_lookback_days must not be negative"
            )

    @classmethod
    def from_json(cls, text: str | None) -> LoadOptions:
        """Parse options from a JSON object, ignoring unknown keys and validating the types of known ones."""
        try:
            event = json.loads(text or "", parse_constant=_refuse_constant)
        except (ValueError, RecursionError) as error:
            raise InvalidOptions(f"the event is not valid JSON: {error}") from error
        if not isinstance(event, dict):
            raise InvalidOptions("the event is not a JSON object")

        options = {name: event[name] for name in _JSON_TYPES if name in event}
        for name, value in options.items():
            if type(value) is not _JSON_TYPES[name]:
                raise InvalidOptions(
                    f"{name} must be of type {_JSON_TYPES[name].__name__}, not {value!r}"
                )
        if "test_end_date" in options:
            options["test_end_date"] = _parse_date(options["test_end_date"])
        return cls(**options)

    def run_time(self, now: datetime) -> datetime:
        """Return the end of the run's load window."""
        run_time = (
            datetime.combine(self.test_end_date, time(23, 59, 59))
            if self.test_end_date
            else now
        )
        if self.initial_lookback_days >= run_time.toordinal():
            raise InvalidOptions("initial_lookback_days reaches back before the year 1")
        return run_time


def _refuse_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def _parse_date(text: str) -> date:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        raise InvalidOptions(f"test_end_date must be written yyyy-MM-dd, not {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidOptions(f"test_end_date {text} is not a date") from error
