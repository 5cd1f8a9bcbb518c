"""Storage I/O for deliveries, stored timetables, feeds and scratch tables."""
