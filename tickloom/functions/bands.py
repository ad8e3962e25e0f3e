"""Colour thresholds for dashboard gauges."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColourThresholds:
    """A base colour and ascending thresholds. A value gets the colour of the highest threshold it meets."""

    base: str
    steps: tuple[tuple[float, str], ...]

    def colour(self, value: Column) -> Column:
        """Return the colour for ``value``, or null if the value is null."""
        colour = F.when(value.isNotNull(), self.base)
        for threshold, colour_name in self.steps:
            colour = F.when(value >= threshold, colour_name).otherwise(colour)
        return colour


RSI_THRESHOLDS = ColourThresholds("blue", ((30, "yellow"), (70, "red")))
CPU_THRESHOLDS = ColourThresholds("green", ((60, "yellow"), (80, "red")))
DISK_THRESHOLDS = ColourThresholds("green", ((70, "yellow"), (90, "red")))
ERROR_THRESHOLDS = ColourThresholds("green", ((1, "red"),))
