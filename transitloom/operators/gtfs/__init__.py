"""Operators that build GTFS feed files from a stored timetable."""
