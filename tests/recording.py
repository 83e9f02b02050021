"""Capture query plans for the DataFrames a job writes or collects, including intermediate results."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import physical_plan

_record_callback: ContextVar[Callable[[DataFrame], None]] = ContextVar(
    "note", default=lambda rows: None
)


def install_recorder(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch DataFrame so that :func:`recorded_plans` captures ``write``, ``collect`` and ``toArrow``."""

    def wrap_with_recording(method: Callable) -> Callable:
        def wrapper(rows: DataFrame) -> object:
            _record_callback.get()(rows)
            return method(rows)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(wrap_with_recording(DataFrame.write.fget))
    )
    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            DataFrame, name, wrap_with_recording(getattr(DataFrame, name))
        )


@contextmanager
def recorded_plans(
    describe: Callable[[DataFrame], object] = physical_plan,
) -> Iterator[list]:
    """Yield a list that accumulates the result of ``describe`` for each DataFrame written or collected in the block."""
    plans = []
    token = _record_callback.set(lambda rows: plans.append(describe(rows)))
    try:
        yield plans
    finally:
        _record_callback.reset(token)


def shuffles(rows: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the DataFrame's physical plan."""
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", inputs))
        for inputs in re.findall(r"\) Exchange\nInput.*", plan)
    ]
