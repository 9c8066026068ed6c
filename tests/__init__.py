"""Tests for the lateline library."""
