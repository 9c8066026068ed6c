"""Analyses that track vehicles from stop to stop to find where delays originate and how they propagate."""
