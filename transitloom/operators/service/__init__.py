"""Timetable service metrics by date, stop, route, hop and operator."""
