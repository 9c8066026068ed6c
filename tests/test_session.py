"""Tests for Spark settings scoped to a context manager."""

from contextlib import ExitStack

from lateline.session import CONCURRENT_WRITER_SETTINGS, with_settings


def test_setting_is_restored_only_after_last_overlapping_context_exits(spark):
    [(key, value)] = CONCURRENT_WRITER_SETTINGS.items()
    original_value = spark.conf.get(key)
    first_context = ExitStack()
    first_context.enter_context(with_settings(spark, CONCURRENT_WRITER_SETTINGS))
    with with_settings(spark, CONCURRENT_WRITER_SETTINGS):
        first_context.close()
        assert spark.conf.get(key) == value
    assert spark.conf.get(key) == original_value
