"""Timetable network analysis: links, walking transfers, travel times and vehicle duties."""
