"""Runs the steps of a layer load in order, logging each and stopping at the first failure."""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.errors.exceptions.captured import convert_exception
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.errors import DataError
from cupel.plans.load_log import FAILED, LOADED, SKIPPED, STARTED, Event, LoadLog
from cupel.session import map_concurrently
from cupel.sources.warehouse import BEFORE_REPLACE_HOOK, Table, Warehouse

logger = logging.getLogger(__name__)

OnError = Literal["raise", "report"]


class LoadFailed(Exception):
    """Raised when a layer load fails. `event` is the failing table's log entry."""

    def __init__(self, event: Event):
        super().__init__(
            f"Loading {event.layer}.{event.table_name} failed: {event.message}"
        )
        self.event = event


class WriteCounts(NamedTuple):
    """The number of rows written and rejected by a step."""

    row_count: int
    rejected_count: int | None = None


@dataclass(frozen=True)
class Step:
    """A full refresh of one table. `write` overwrites the table, so it is idempotent."""

    table: Table
    write: Callable[[], WriteCounts]


def run_layer(
    warehouse: Warehouse,
    steps: Sequence[Step],
    loaded_at: datetime,
    on_error: OnError = "raise",
    resume: bool = False,
    workers: int = 1,
) -> DataFrame:
    """Run the steps and return the run log: one row per table, plus step 0 for the whole layer.

    Up to `workers` steps write concurrently, but they commit in step order. The result therefore
    matches a sequential run: the first failing table is left empty and later tables are untouched.
    The failure is logged, and raised as `LoadFailed` unless `on_error` is "report".

    With `resume`, the last run is continued if it is incomplete: tables logged as loaded are
    skipped and all others are rewritten.
    """
    if on_error not in ("raise", "report"):
        raise ValueError(f"on_error must be 'raise' or 'report', not {on_error!r}")
    log = LoadLog(warehouse)
    start_event, loaded_tables = _start_attempt(
        log, steps[0].table.layer, loaded_at, resume
    )
    start_time = time.monotonic()
    failures: list[LoadFailed] = []

    pending_steps = [step for step in steps if step.table.name not in loaded_tables]
    success_futures: list[Future[bool]] = [Future() for _ in pending_steps]

    def run_pending_step(index: int) -> None:
        step = pending_steps[index]
        prior_futures = success_futures[:index]
        step_number = steps.index(step) + 1
        event = replace(
            start_event, step=step_number, table_name=step.table.name, status=SKIPPED
        )
        try:
            if all(future.result() for future in prior_futures if future.done()):
                event = _run_step(warehouse, step, event, prior_futures)
        except LoadFailed as failure:
            failures.append(failure)
            event = failure.event
        finally:
            success_futures[index].set_result(event.status == LOADED)
        log.record(event)
        logger.info("%s.%s: %s", event.layer, event.table_name, event.status)

    map_concurrently(
        warehouse.spark, run_pending_step, range(len(pending_steps)), workers
    )
    status = FAILED if failures else LOADED
    log.record(replace(start_event, status=status, seconds=_seconds_since(start_time)))
    if failures and on_error == "raise":
        raise failures[0]
    return log.read_run(start_event.layer, start_event.run).filter(
        F.col("status") != STARTED
    )


def _start_attempt(
    log: LoadLog, layer: str, loaded_at: datetime, resume: bool
) -> tuple[Event, set[str]]:
    """Log an attempt's start event and return it with the names of the tables already loaded."""
    run = log.last_run(layer)
    prior_events = log.events(layer, run) if resume else []
    loaded_events = [event for event in prior_events if event.status == LOADED]
    if prior_events and all(event.table_name for event in loaded_events):
        attempt = max(event.attempt for event in prior_events) + 1
    else:
        run, attempt, loaded_events = run + 1, 1, []
    start_event = Event(layer, run, attempt, loaded_at.replace(tzinfo=None).isoformat())
    log.record(start_event)
    return start_event, {event.table_name for event in loaded_events}


def _run_step(
    warehouse: Warehouse, step: Step, event: Event, prior_futures: list[Future[bool]]
) -> Event:
    """Run a step and return `event` marked as loaded, or unchanged if a prior step failed."""

    def prior_steps_succeeded() -> bool:
        return all(future.result() for future in prior_futures)

    def wait_for_prior_steps() -> None:
        if not prior_steps_succeeded():
            raise DataError("An earlier step failed")

    start_time = time.monotonic()
    hook_token = BEFORE_REPLACE_HOOK.set(wait_for_prior_steps)
    try:
        write_counts = step.write()
    except (DataError, PySparkException, Py4JJavaError) as error:
        if not prior_steps_succeeded():
            return event
        warehouse.clear(step.table)
        failed_event = replace(
            event, status=FAILED, row_count=0, seconds=_seconds_since(start_time)
        )
        raise LoadFailed(_with_error(failed_event, error)) from error
    finally:
        BEFORE_REPLACE_HOOK.reset(hook_token)
    loaded_event = replace(
        event,
        status=LOADED,
        seconds=_seconds_since(start_time),
        **write_counts._asdict(),
    )
    return loaded_event if prior_steps_succeeded() else event


def _seconds_since(start_time: float) -> float:
    return round(time.monotonic() - start_time, 3)


def _with_error(event: Event, error: Exception) -> Event:
    if isinstance(error, Py4JJavaError):
        error = convert_exception(error.java_exception)
    if isinstance(error, PySparkException):
        error_class = error.getCondition()
        sql_state = error.getSqlState()
    else:
        error_class, sql_state = None, error.sql_state
    return replace(
        event,
        error_class=error_class or type(error).__name__,
        sql_state=sql_state,
        message=str(error).partition("\n")[0],
    )
