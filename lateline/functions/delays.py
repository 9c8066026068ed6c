"""Business rules for delays in seconds: categories, the lateness threshold and the plausible range."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay categories in order of increasing severity.
CATEGORIES = ("on_time", "minor", "moderate", "severe")
ON_TIME, MINOR, MODERATE, SEVERE = CATEGORIES


@dataclass(frozen=True)
class DelayRules:
    """Delay thresholds in seconds, where positive means late. All bounds are inclusive."""

    category_bounds: tuple[int, int, int] = (0, 300, 900)
    delayed_above: int = 60
    earliest: int = -3600
    latest: int = 7200

    @property
    def severe_above(self) -> int:
        return self.category_bounds[-1]

    def category(self, seconds: Column) -> Column:
        """Return the first category whose upper bound is not exceeded. A null delay falls through to severe."""
        cases = [
            F.when(seconds <= bound, name)
            for name, bound in zip(CATEGORIES, self.category_bounds)
        ]
        return F.coalesce(*cases, F.lit(SEVERE))

    def is_delayed(self, seconds: Column) -> Column:
        """Return whether the delay exceeds the lateness threshold; false for a null delay."""
        return F.coalesce(seconds > self.delayed_above, F.lit(False))

    def is_plausible(self, seconds: Column) -> Column:
        """Return whether the delay is within the plausible range; null for a null delay."""
        return seconds.between(self.earliest, self.latest)


DEFAULT_DELAY_RULES = DelayRules()


def is_severe() -> Column:
    """Return whether the row's ``delay_category`` is severe."""
    return F.col("delay_category") == SEVERE


def to_minutes(seconds: Column) -> Column:
    """Convert whole seconds to minutes, rounded to two decimal places.

    A second is 5/3 hundredths of a minute, so rounding ties cannot occur. That makes
    ``rint`` exact, and it avoids the decimal object that ``round`` allocates for every row.
    """
    return F.rint(seconds.cast("double") * 5 / 3) / 100
