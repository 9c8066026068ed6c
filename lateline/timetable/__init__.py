"""Comparisons of the feed with the timetable: schedule adherence and gaps in feed coverage."""
