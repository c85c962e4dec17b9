"""The scheduled job: ingest landed files, clean them, and publish summaries and anomaly flags."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from gustline.plans.bronze import ingest
from gustline.plans.gold import publish_gold
from gustline.plans.incremental import merge_new_loads
from gustline.plans.silver import publish_silver, read_silver
from gustline.settings import Settings
from gustline.sources.fleet import Fleet
from gustline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(eq=False)
class TaskFailed(RuntimeError):
    """Raised when a task fails and downstream tasks are skipped. The original error is chained."""

    task: str
    skipped: list[str]

    def __str__(self) -> str:
        return f"task {self.task} failed; skipped: {', '.join(self.skipped) or 'none'}"


def run_job(
    warehouse: Warehouse,
    landing_path: str,
    checkpoint_path: str,
    fleet: Fleet,
    settings: Settings,
    *,
    incremental: bool = False,
) -> None:
    """Run the ingest, clean and report tasks. Handles initial runs, later runs and restarts.

    Tasks exchange data only through tables. Each is idempotent, either skipping completed work or
    overwriting its tables, so a restart recovers from any partial output of a failed run.

    Args:
        incremental: Merge only new raw rows instead of reprocessing the full history. Reports match
            a full refresh while the fleet and rules are unchanged; run a full refresh after a change.
    """

    def refresh_silver() -> None:
        if incremental:
            merge_new_loads(warehouse, fleet, settings)
        else:
            publish_silver(warehouse, warehouse.raw.read(), fleet, settings)

    _run_in_order(
        ingest=lambda: ingest(warehouse, landing_path, checkpoint_path, settings),
        clean=refresh_silver,
        report=lambda: publish_gold(warehouse, *read_silver(warehouse), settings),
    )


def _run_in_order(**tasks: Callable[[], None]) -> None:
    pending_tasks = list(tasks)
    while pending_tasks:
        name = pending_tasks.pop(0)
        start_time = time.monotonic()
        try:
            tasks[name]()
        except Exception as error:
            failure = TaskFailed(name, pending_tasks)
            log.error("%s", failure)
            raise failure from error
        log.info("task %s took %.1f s", name, time.monotonic() - start_time)
