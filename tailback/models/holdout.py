"""Time-based train/test split and shared model utilities."""

import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.ml import Model
from pyspark.sql import DataFrame

from tailback.functions.clock import hour_of_day, is_weekday, utc_midnight
from tailback.functions.sql import literal
from tailback.operators.observations import get_date_range

WEEK = timedelta(days=7)
# Local solar hour, approximated from longitude so that rush hours align across time zones.
LOCAL_HOUR = (
    f"int(pmod({hour_of_day('request_time')} + floor(longitude / 15 + 0.5D), 24))"
)


@dataclass(frozen=True)
class Holdout:
    """A split that tests on the seven UTC dates from ``test_start`` and trains on all earlier dates."""

    oldest_date: date
    test_start: date

    @classmethod
    def of(cls, history: DataFrame) -> "Holdout":
        """Create a split whose test week ends on the latest date in ``history``, or an arbitrary date if empty."""
        min_date, max_date = get_date_range(history)
        max_date = max_date or date(2000, 1, 1)
        return cls(min_date or max_date, max_date - WEEK + timedelta(days=1))

    def a_week_earlier(self) -> "Holdout":
        return Holdout(self.oldest_date, self.test_start - WEEK)

    def in_training(self, timestamp_expr: str = "request_time") -> str:
        """Return a SQL predicate that checks whether a timestamp precedes the test week."""
        return f"({timestamp_expr} < {utc_midnight(literal(self.test_start))})"

    def in_test_week(self, timestamp_expr: str) -> str:
        return f"(NOT {self.in_training(timestamp_expr)} AND {timestamp_expr} < {utc_midnight(literal(self.test_start + WEEK))})"

    def test_dates(self) -> str:
        """Return a SQL expression for the array of seven test dates."""
        return (
            f"transform(sequence(0, 6), n -> date_add({literal(self.test_start)}, n))"
        )

    def training_days(self, weekdays: bool) -> int:
        """Count the weekdays or weekend days in the training period, including dates with no rows."""
        days = (
            self.oldest_date + timedelta(days=n)
            for n in range((self.test_start - self.oldest_date).days)
        )
        return sum((day.weekday() < 5) == weekdays for day in days)

    def training_days_like(self, date_expr: str) -> str:
        """Return a SQL expression for ``training_days`` of the given date's day type (weekday or weekend)."""
        return f"IF({is_weekday(date_expr)}, {self.training_days(True)}, {self.training_days(False)})"


def save_and_reload(model: Model, model_dir: str) -> Model:
    """Save a fitted model to a unique, timestamp-prefixed path and reload it for prediction."""
    path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    return type(model).load(path)
