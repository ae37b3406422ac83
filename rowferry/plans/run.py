"""Job execution: run options, step retries and the run log."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from itertools import count
from time import sleep
from uuid import uuid4

from pyspark.sql import DataFrame

from rowferry.layouts import Layout
from rowferry.parallel import MAX_PARALLEL_TABLES, Result, run_in_parallel
from rowferry.sources.files import write_new_file
from rowferry.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Metrics = Mapping[str, int]

RUN_LOG_SCHEMA = (
    "run_id string, pipeline string, step_no int, table_name string, step string, attempt int, "
    "outcome string, started_at timestamp_ntz, duration_ms bigint, figures map<string,bigint>, "
    "detail string"
)


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a job run.

    ``now`` is the timestamp written to rows and checkpoints; it defaults to the run's start time.
    A retryable step is retried up to ``retries`` times, ``retry_wait`` seconds apart.
    ``before_step`` is a hook called with the table and step names; it may raise to fail the step.
    """

    now: datetime | None = None
    retries: int = 1
    retry_wait: float = 30.0
    parallel_tables: int = MAX_PARALLEL_TABLES
    before_step: Callable[[str | None, str], None] | None = None


@dataclass
class TableReport:
    """A run's result for one table: its summed step metrics, or the reason it was skipped."""

    figures: Counter = field(default_factory=Counter)
    skipped: str | None = None


Reports = dict[str, TableReport]


class Run:
    """Executes the steps of a job and logs each attempt as soon as it finishes."""

    def __init__(self, warehouse: Warehouse, pipeline: str, options: RunOptions):
        started_at = utc_now()
        self.now = options.now or started_at
        self.run_id = f"{started_at:%Y%m%dT%H%M%S%f}-{uuid4().hex[:6]}"
        self.reports: Reports = {}
        self._warehouse = warehouse
        self._pipeline = pipeline
        self._options = options
        self._step_numbers = count()

    def step(
        self,
        layout: Layout | None,
        name: str,
        func: Callable[..., Result],
        *args: object,
        retry: bool = False,
    ) -> Result:
        """Run ``func(*args)`` as a step. A returned mapping is recorded as the step's metrics.

        A step that is not table-specific has no ``layout`` and is reported under its own name.
        """
        table = layout and layout.name
        max_attempts = 1 + (self._options.retries if retry else 0)
        for attempt in count(1):
            try:
                with self.recorded(table, name, attempt) as record:
                    if self._options.before_step:
                        self._options.before_step(table, name)
                    result = func(*args)
                    if isinstance(result, Mapping):
                        record["figures"] = dict(result)
                        self.reports.setdefault(
                            table or name, TableReport()
                        ).figures.update(result)
                    return result
            except Exception:
                if attempt == max_attempts:
                    raise
            sleep(self._options.retry_wait)

    def skip(self, layout: Layout, reason: str) -> None:
        self.reports[layout.name] = TableReport(skipped=reason)
        with self.recorded(layout.name, "load") as record:
            record.update(outcome="skipped", detail=reason)

    def for_each(
        self, layouts: Iterable[Layout], func: Callable[[Layout], Result]
    ) -> dict[Layout, Result]:
        return run_in_parallel(
            self._warehouse.spark, func, layouts, self._options.parallel_tables
        )

    def step_each(
        self,
        layouts: Iterable[Layout],
        name: str,
        func: Callable[[Layout], Result],
        *,
        retry: bool = False,
    ) -> dict[Layout, Result]:
        """Run ``func(layout)`` as a separate step for each table."""
        return self.for_each(
            layouts, lambda layout: self.step(layout, name, func, layout, retry=retry)
        )

    @contextmanager
    def recorded(
        self, table: str | None, step: str, attempt: int = 1
    ) -> Iterator[dict]:
        """Time a block and write its run log record. The block may update the yielded record."""
        started_at = utc_now()
        record = {
            "run_id": self.run_id,
            "pipeline": self._pipeline,
            "step_no": next(self._step_numbers),
            "table_name": table,
            "step": step,
            "attempt": attempt,
            "outcome": "succeeded",
            "started_at": started_at.isoformat(),
        }
        if record["step_no"] == 0:
            self._write({**record, "outcome": "running"})
        try:
            yield record
        except BaseException as error:
            record.update(outcome="failed", detail=f"{type(error).__name__}: {error}")
            raise
        finally:
            duration_ms = max(0, (utc_now() - started_at) // timedelta(milliseconds=1))
            self._write({**record, "duration_ms": duration_ms})

    def _write(self, record: dict) -> None:
        line = json.dumps(record)
        logger.log(
            logging.WARNING if record["outcome"] == "failed" else logging.INFO, line
        )
        filename = f"{self.run_id}-{record['step_no']:04d}-{record['outcome']}.json"
        path = f"{self._warehouse.run_log_path}/{filename}"
        write_new_file(self._warehouse.spark, path, line.encode())


@contextmanager
def start_run(
    warehouse: Warehouse, pipeline: str, options: RunOptions
) -> Iterator[Run]:
    """Start a run scoped to the ``with`` block. It is logged as step 0, named ``run``."""
    run = Run(warehouse, pipeline, options)
    with run.recorded(None, "run"):
        yield run


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per run and per step attempt. A run that was killed stays ``running``."""
    records_df = warehouse.spark.read.schema(RUN_LOG_SCHEMA).json(
        warehouse.run_log_path
    )
    finished_df = records_df.where("outcome != 'running'")
    running_df = records_df.join(finished_df, ["run_id", "step_no"], "left_anti")
    return finished_df.unionByName(running_df)


def utc_now() -> datetime:
    """Return the current time as the tables store it: naive UTC, truncated to milliseconds."""
    now = datetime.now(timezone.utc)
    return now.replace(tzinfo=None, microsecond=now.microsecond // 1000 * 1000)
