"""Fault injection helpers for testing the state left by a failed job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INJECTED_ERROR_MESSAGE = "injected failure"


def with_task_failure(df: DataFrame) -> DataFrame:
    """Make any task that writes a row fail, keeping the same columns. Without ``coalesce``, planning would fail first."""
    last_field = df.schema[-1]
    return df.coalesce(1).withColumn(
        last_field.name, F.raise_error(INJECTED_ERROR_MESSAGE).cast(last_field.dataType)
    )


def with_transient_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("injected loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def crash(owner: type, method: str, after_calls: int) -> Iterator[None]:
    """Patch the method to raise after ``after_calls`` calls (before the first if 0), and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_method(*args, **kwargs):
        result = original(*args, **kwargs) if after_calls else None
        if next(call_counter) >= after_calls:
            raise OSError(INJECTED_ERROR_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_ERROR_MESSAGE
    ):
        patch.setattr(owner, method, failing_method)
        yield
