"""Bin a numeric metric into ordered tiers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels for players and actors, from lowest to highest.
CLASS_LABELS = ("bad", "average", "good", "star")


@dataclass(frozen=True)
class TierScale:
    """Tier labels in ascending order, with the thresholds a metric must exceed to move up."""

    bounds: tuple[float, ...]
    labels: tuple[str, ...] = CLASS_LABELS

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1:
            raise ValueError("a scale needs one more label than bounds")
        if list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError("bounds must be strictly ascending")

    def classify(self, metric: Column) -> Column:
        """Return the tier for ``metric``. Upper bounds are inclusive; nulls get the lowest tier."""
        tier = F.lit(self.labels[0])
        for bound, label in zip(self.bounds, self.labels[1:]):
            tier = F.when(metric > bound, label).otherwise(tier)
        return tier
