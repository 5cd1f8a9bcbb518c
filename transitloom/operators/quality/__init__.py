"""Data quality checks for stored timetables and feeds."""
