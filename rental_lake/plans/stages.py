"""Stage execution with run logging and per-market failure isolation."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame

from rental_lake.monitoring.runs import ERROR, OK, RUNNING
from rental_lake.sources.config import ALL_MARKETS
from rental_lake.sources.scratch import scratch_scope
from rental_lake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Processes a batch of markets for a stage and returns the number of rows written for each.
MarketTask = Callable[[Sequence[str]], Mapping[str, int]]


@dataclass(frozen=True)
class StageResult:
    stage: str
    market_id: str
    rows_written: int = 0
    error: Exception | None = None


def raise_on_failure(results: Iterable[StageResult]) -> None:
    for result in results:
        if result.error is not None:
            raise result.error


def collect_market_ids(markets: DataFrame, extra_ids: Iterable[str] = ()) -> list[str]:
    """Return the configured market IDs plus ``extra_ids``. Safe to collect: one ID per city."""
    return sorted(
        {row.market_id for row in markets.select("market_id").collect()}.union(
            extra_ids
        )
    )


def run_stage(warehouse: Warehouse, stage: str, task: Callable[[], int]) -> StageResult:
    """Run a stage across all markets as a single logged run. Failures are logged and re-raised."""
    results = run_per_market(
        warehouse, stage, [ALL_MARKETS], lambda _: {ALL_MARKETS: task()}
    )
    raise_on_failure(results)
    return results[0]


def run_per_market(
    warehouse: Warehouse, stage: str, markets: Sequence[str], task: MarketTask
) -> list[StageResult]:
    """Run a stage, logging one run per market.

    All markets are processed in one batch. If it fails, nothing is committed, and the batch is
    bisected and retried until the failing markets are isolated. If the task also fails on an empty
    batch, the error is not market-specific, so all markets fail without further retries.
    """
    run_ids = {market: uuid4().hex for market in markets}

    def record_results(results: list[StageResult]) -> list[StageResult]:
        _append_run_log(
            warehouse,
            [_build_completion_record(run_ids[r.market_id], r) for r in results],
        )
        return results

    def try_batch(batch: Sequence[str]) -> Mapping[str, int] | Exception:
        try:
            with scratch_scope(), warehouse.atomic():
                return task(batch)
        except Exception as error:
            log.exception("Stage %s failed for markets %s", stage, list(batch))
            return error

    @cache
    def fails_on_empty_batch() -> bool:
        return isinstance(try_batch([]), Exception)

    def run_with_bisection(batch: Sequence[str]) -> list[StageResult]:
        result = try_batch(batch)
        if not isinstance(result, Exception):
            return record_results(
                [StageResult(stage, market, result.get(market, 0)) for market in batch]
            )
        if len(batch) == 1 or fails_on_empty_batch():
            return record_results(
                [StageResult(stage, market, error=result) for market in batch]
            )
        mid = len(batch) // 2
        return run_with_bisection(batch[:mid]) + run_with_bisection(batch[mid:])

    if not run_ids:
        return []
    start_fields = {"status": RUNNING, "stage": stage}
    _append_run_log(
        warehouse,
        [
            {"run_id": run_id, "market_id": m, **start_fields}
            for m, run_id in run_ids.items()
        ],
    )
    return run_with_bisection(list(run_ids))


def _build_completion_record(run_id: str, result: StageResult) -> dict:
    failed = result.error is not None
    return {
        "run_id": run_id,
        "status": ERROR if failed else OK,
        "rows_written": result.rows_written,
        "error": str(result.error) if failed else None,
    }


def _append_run_log(warehouse: Warehouse, records: list[dict]) -> None:
    now = datetime.now(UTC).replace(tzinfo=None)
    warehouse.append_records(
        "sync_run_log", [{**record, "logged_at": now} for record in records]
    )
