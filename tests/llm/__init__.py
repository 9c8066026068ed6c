"""Tests for the corpus operators. All credentials, toxic text and leaked passages in them are synthetic."""
