"""Predicates and column expressions for stop calls (rows of the passtime table)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from transitloom.functions.clock import parse_time_seconds

# Sentinel values that data providers use for a missing departure time or platform.
NO_DEPARTURE = "00:00:00"
PLATFORM_PLACEHOLDERS = ("-", "Left", "Right")


def is_public() -> Column:
    """Check whether passengers can use the call. Infopoints are dummy calls for displays only."""
    return col("journeystoptype") != "INFOPOINT"


def is_flagged_first() -> Column:
    """Check whether the provider flagged the call as the start of its journey."""
    return col("journeystoptype") == "FIRST"


def is_flagged_last() -> Column:
    """Check whether the provider flagged the call as the end of its journey."""
    return col("journeystoptype") == "LAST"


def departure_time() -> Column:
    """Return the departure time string, or the arrival time at a terminus with no departure."""
    raw_departure = col("targetdeparturetime")
    use_arrival = is_flagged_last() & (raw_departure == NO_DEPARTURE)
    return when(use_arrival, col("targetarrivaltime")).otherwise(raw_departure)


def call_seconds() -> dict[str, Column]:
    """Return ``arr`` and ``dep`` in seconds into the operation date, each null if malformed."""
    return {
        "arr": parse_time_seconds(col("targetarrivaltime")),
        "dep": parse_time_seconds(departure_time()),
    }


def platform_code() -> Column:
    """Return the call's platform code, or null for a placeholder."""
    side_code = col("sidecode")
    return when(~side_code.isin(*PLATFORM_PLACEHOLDERS), side_code)
