"""Configurable parameters for delay estimation."""

from dataclasses import dataclass


@dataclass(frozen=True)
class WeekdayFactors:
    """Weights for incidents observed on a different day of the week than the trip, by day of observation."""

    weekday: float = 1 / 5
    weekend: float = 1 / 2
    roadwork_weekday: float = 5 / 7
    roadwork_weekend: float = 2 / 7


@dataclass(frozen=True)
class TimeBand:
    """Time-of-day tolerance, in minutes, for matching an observation to a step. Seconds are ignored."""

    minutes: int = 1
    crosses_hours: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.minutes < 720:
            raise ValueError(
                f"a time band must be from 0 to 719 minutes, not {self.minutes}"
            )


@dataclass(frozen=True)
class EstimateSettings:
    """Settings that control how delays are estimated from routes and history."""

    band: TimeBand = TimeBand()
    factors: WeekdayFactors = WeekdayFactors()
    cells_per_degree: int = 100
    min_chance: int = 10


DEFAULT_SETTINGS = EstimateSettings()
