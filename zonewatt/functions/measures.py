"""Plausibility rules and derived quantities for weather measures."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Inclusive range of physically plausible values for each measure.
PLAUSIBLE_RANGES = {
    "temp": (-60.0, 60.0),
    "dwpt": (-60.0, 60.0),
    "rhum": (0.0, 100.0),
    "prcp": (0.0, math.inf),
    "wspd": (0.0, math.inf),
    "pres": (850.0, 1100.0),
    "coco": (0.0, math.inf),
}

# Conventional balance point, in degrees Celsius, at which buildings need no heating or cooling.
BALANCE_TEMP = 18


def is_plausible(measure: str) -> Column:
    """Check the named column against its plausible range: false for NaN, null for null."""
    return col(measure).between(*PLAUSIBLE_RANGES[measure])


def null_if_implausible(measure: str) -> Column:
    """Return the named column with implausible values replaced by null."""
    return when(is_plausible(measure), col(measure))


def heating_degrees(temp: Column, balance_temp: Column | int = BALANCE_TEMP) -> Column:
    """Return the degrees below the balance temperature, or null if the temperature is null."""
    return when(temp >= balance_temp, 0.0).otherwise(balance_temp - temp)


def cooling_degrees(temp: Column, balance_temp: Column | int = BALANCE_TEMP) -> Column:
    """Return the degrees above the balance temperature, or null if the temperature is null."""
    return when(temp <= balance_temp, 0.0).otherwise(temp - balance_temp)
