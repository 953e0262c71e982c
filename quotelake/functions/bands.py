"""Threshold bands that map numeric metrics to categorical labels."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


@dataclass(frozen=True)
class Bands:
    """Labels for values strictly above or below thresholds; the first match wins.

    Nulls and values that match no threshold are labelled ``otherwise``.
    """

    otherwise: str
    above: dict[str, float] = field(default_factory=dict)
    below: dict[str, float] = field(default_factory=dict)

    def label(self, value: Column) -> Column:
        """Map each value to its band label."""
        matches = [
            when(value > threshold, name) for name, threshold in self.above.items()
        ]
        matches += [
            when(value < threshold, name) for name, threshold in self.below.items()
        ]
        return coalesce(*matches, lit(self.otherwise))


# Thresholds on percent change.
DIRECTION = Bands(above={"UP": 0}, below={"DOWN": 0}, otherwise="STABLE")
MOVEMENT = Bands(above={"gainer": 0}, otherwise="loser")
PERFORMANCE = Bands(above={"gainers": 5}, below={"losers": -5}, otherwise="stable")
SYMBOL_TREND = Bands(
    above={"surging": 5, "rising": 0}, below={"falling": -5}, otherwise="flat"
)
PRICE_TREND = Bands(above={"bullish": 5}, below={"bearish": -5}, otherwise="sideways")

# Thresholds on absolute percent change.
VOLATILITY = Bands(above={"high": 10, "medium": 3}, otherwise="low")

# Thresholds on the percentage of assets that gained.
SENTIMENT = Bands(above={"optimistic": 60, "neutral": 40}, otherwise="pessimistic")

# Thresholds on the coefficient of variation of price (standard deviation / mean).
VOLATILITY_TREND = Bands(
    above={"high_volatility": 0.1, "medium_volatility": 0.05},
    otherwise="low_volatility",
)

# Thresholds on mean 24-hour volume in dollars.
VOLUME_TREND = Bands(
    above={"high_volume": 1_000_000, "medium_volume": 100_000}, otherwise="low_volume"
)

# Thresholds on the absolute correlation coefficient.
SIGNIFICANCE = Bands(above={"strong": 0.7, "moderate": 0.3}, otherwise="weak")
