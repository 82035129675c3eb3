"""Retry logic for load steps that still fail after Spark's own task retries."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import PySparkException

from starloom.errors import ModelError, SourceError, WarehouseError

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def with_retry(
    step: Callable[[], Result], description: str, retries: int = 1
) -> Result:
    """Run ``step``, retrying up to ``retries`` times. Model, source and warehouse errors are not retried.

    Validation errors raised inside a Spark job, such as for an unparseable date, are re-raised as `SourceError`.
    """
    try:
        return step()
    except (ModelError, SourceError, WarehouseError):
        raise
    except Exception as error:
        if (
            isinstance(error, PySparkException)
            and error.getCondition() == "USER_RAISED_EXCEPTION"
        ):
            raise SourceError(error.getMessageParameters()["errorMessage"]) from error
        if not retries:
            raise
        log.warning("%s failed and is tried again: %s", description, error)
        return with_retry(step, description, retries - 1)
