"""Published identifiers, built from the key columns of the stored tables."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

SEPARATOR = "|"
STATION_PREFIX = "sa_"


def composite_id(*columns: str) -> Column:
    """Concatenate the columns into a pipe-delimited string, treating nulls as empty strings."""
    parts = ", ".join(f"coalesce(CAST({name} AS string), '')" for name in columns)
    return expr(f"concat_ws('{SEPARATOR}', {parts})")


def service_id() -> Column:
    """Build the ID of a service group, a set of journeys with the same operating dates."""
    return composite_id("dataownercode", "localservicelevelcode")


def route_id() -> Column:
    """Build the route ID from the operator and line."""
    return composite_id("dataownercode", "lineplanningnumber")


def trip_id() -> Column:
    """Build a journey's trip ID. Unlike in the table key, the line precedes the service level."""
    return composite_id(
        "dataownercode",
        "lineplanningnumber",
        "localservicelevelcode",
        "journeynumber",
        "fortifyordernumber",
    )


def station_id(area_code: Column) -> Column:
    """Build the stop ID of a stop area; null if the area code is null."""
    return concat(lit(STATION_PREFIX), area_code)
