"""Run a job's stages sequentially and record every attempt in the warehouse run log."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.functions.calendar import utc_now, wall_clock
from boomgate.storage.table import Table

logger = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
NO_DATA = "NO_DATA"
SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class StageResult:
    """The status and record counts of a stage. ``details`` holds stage-specific metrics."""

    status: str
    processed: int | None = None
    inserted: int | None = None
    failed: int | None = None
    error: str | None = None
    details: dict = field(default_factory=dict)


class JobRun:
    """One execution of a job, identified in the run log by ``job`` and ``execution_date``.

    The log also acts as a checkpoint: a restarted run resumes after its last successful stage.
    """

    def __init__(
        self, run_log: Table, job: str, execution_date: datetime | None = None
    ):
        self._log = run_log
        self._identity = {
            "dag_id": F.lit(job),
            "execution_date": wall_clock(execution_date or utc_now()),
        }
        self._ours = (F.col("dag_id") == job) & (
            F.col("execution_date") == self._identity["execution_date"]
        )
        self._last_id, self._finished = 0, []
        run_log.recover()
        if run_log.exists():
            completed_tasks = F.collect_set(
                F.when(self._ours & (F.col("status") == SUCCESS), F.col("task_id"))
            )
            self._last_id, self._finished = (
                run_log.read()
                .agg(F.zeroifnull(F.max("log_id")), completed_tasks)
                .first()
            )

    def entries(self) -> DataFrame:
        """Return the log entries for this run."""
        return self._log.read().filter(self._ours)

    def execute(
        self,
        stages: Mapping[str, Callable[[], StageResult]],
        *,
        retries: int = 0,
        retry_delay: float = 0.0,
    ) -> dict[str, StageResult]:
        """Run the stages in order, skipping the rest once a stage fails after all retries or finds no data."""
        results: dict[str, StageResult] = {}
        for task_id, stage in stages.items():
            if any(result.status != SUCCESS for result in results.values()):
                results[task_id] = self._record(task_id, StageResult(SKIPPED))
            elif task_id in self._finished:
                results[task_id] = StageResult(
                    SUCCESS, details={"finished_earlier": True}
                )
            else:
                results[task_id] = self._attempt(task_id, stage)
                for _ in range(retries):
                    if results[task_id].status == FAILED:
                        time.sleep(retry_delay)
                        results[task_id] = self._attempt(task_id, stage)
        return results

    def _attempt(self, task_id: str, stage: Callable[[], StageResult]) -> StageResult:
        start_time = utc_now()
        try:
            result = stage()
        except Exception as error:
            logger.exception("Stage %s failed", task_id)
            result = StageResult(FAILED, error=f"{type(error).__name__}: {error}")
        return self._record(task_id, result, start_time)

    def _record(
        self, task_id: str, result: StageResult, start_time: datetime | None = None
    ) -> StageResult:
        logger.info("Stage %s ended: %s", task_id, result)
        end_time = start_time and max(start_time, utc_now())
        self._last_id += 1
        log_entry = {
            "log_id": self._last_id,
            "task_id": task_id,
            "task_start_time": start_time and start_time.isoformat(),
            "task_end_time": end_time and end_time.isoformat(),
            "task_duration_seconds": start_time
            and (end_time - start_time).total_seconds(),
            "status": result.status,
            "error_message": result.error,
            "records_processed": result.processed,
            "records_inserted": result.inserted,
            "records_failed": result.failed,
        }
        self._log.append_row(self._identity | log_entry)
        return result


def raise_on_failure(results: Mapping[str, StageResult]) -> None:
    """Raise ``RuntimeError`` if any stage failed."""
    for task_id, result in results.items():
        if result.status == FAILED:
            raise RuntimeError(f"Stage {task_id} failed: {result.error}")
