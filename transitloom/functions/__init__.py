"""Column expressions for the delivery format, identifiers, times, coordinates and GTFS codes."""
