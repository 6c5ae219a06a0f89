"""Validated job parameters. An invalid value fails the job before it reads or writes any data."""

import json
import re
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from skyledger.filesystem import read_text


def parse_date(name: str, text: object) -> date:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        raise ValueError(f"{name} must be given as yyyy-MM-dd, not {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise ValueError(f"{name} is not a real date: {text!r}") from None


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range. Both bounds are required."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if not isinstance(self.start, date) or not isinstance(self.end, date):
            raise ValueError(
                f"both bounds must be dates, not {self.start!r} and {self.end!r}"
            )
        if self.start > self.end:
            raise ValueError(f"start_date {self.start} lies after end_date {self.end}")

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> Self:
        return cls(parse_date("start_date", start), parse_date("end_date", end))

    def contains(self, column: str) -> Column:
        """Return a date range predicate that supports partition pruning. Null dates yield null."""
        return col(column).between(self.start.isoformat(), self.end.isoformat())


@dataclass(frozen=True)
class Market:
    """The flights of one carrier departing from one country."""

    carrier: str
    origin_country: str


# The market and date range of the standard report.
HOME_MARKET = Market(carrier="KL", origin_country="Netherlands")
REPORT_WINDOW = DateWindow.parse("2017-12-09", "2020-03-10")


@dataclass(frozen=True)
class RunParameters:
    """Configuration for one application run, loaded from a parameter file."""

    bookings_source: str
    window: DateWindow
    market: Market = HOME_MARKET

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse the source path, date range and optional market override from JSON."""
        config = json.loads(text)
        if not isinstance(config, dict):
            raise ValueError("the parameter file must hold one JSON object")

        def get_required_string(name: str, default: str | None = None) -> str:
            value = config.get(name, default)
            if not isinstance(value, str) or not value.strip():
                raise ValueError(f"{name} must be given as text, not {value!r}")
            return value

        return cls(
            get_required_string("source_bookings_data_path"),
            DateWindow.parse(config.get("start_date"), config.get("end_date")),
            Market(
                get_required_string("carrier", HOME_MARKET.carrier),
                get_required_string("origin_country", HOME_MARKET.origin_country),
            ),
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_json(read_text(spark, path))
