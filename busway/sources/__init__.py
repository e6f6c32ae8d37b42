"""Readers and writers: input tables, timetable feeds and result sinks."""
