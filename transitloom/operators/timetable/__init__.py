"""Operators for deriving journeys and visits from a stored timetable and keeping it up to date."""
