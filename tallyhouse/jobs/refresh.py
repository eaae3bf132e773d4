"""Full refresh from feeds through bronze, silver, gold and marts, with resume and rollback."""

import json
import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallyhouse.jobs.ingest import AUDIT_TABLES
from tallyhouse.jobs.stages import STAGE_TABLES, STAGES, run_stage, summarize_tables
from tallyhouse.rules import DEFAULT_RULES, CleansingRules
from tallyhouse.sources.files import read_text, write_text
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PROGRESS = "refresh_progress.json"
_RESTORE_POINT = "refresh_restore_point.json"
_TABLES = [
    *AUDIT_TABLES.values(),
    *(table for stage in STAGES for table in STAGE_TABLES[stage]),
]

# Reports of the executed stages, keyed by stage name.
StageReports = dict[str, DataFrame]


@dataclass(frozen=True)
class FullRefresh:
    """Rebuilds all ten tables of a warehouse from two feed folders.

    Each stage reads the previous stage's output, and a failure stops the run. Two state files in
    the warehouse record the completed stages and the table versions :func:`undo_refresh` restores.
    """

    transactions_folder: str
    merchants_folder: str
    warehouse: Warehouse
    rules: CleansingRules = DEFAULT_RULES

    def run(
        self,
        run_time: datetime | None = None,
        until: str = STAGES[-1],
        start: str = STAGES[0],
    ) -> StageReports:
        """Run the stages from ``start`` through ``until``, even if they already completed."""
        return self._run_stages(
            STAGES.index(start), until, run_time or datetime.now(UTC)
        )

    def resume(self, until: str = STAGES[-1]) -> StageReports:
        """Resume the last run from its first incomplete stage, reusing its ``run_time``."""
        if not (progress := _load_state(self.warehouse, _PROGRESS)):
            return self.run(until=until)
        is_done = [
            stage in progress["finished"] and self._is_stored(stage) for stage in STAGES
        ]
        if all(is_done):
            return {}
        run_time = datetime.fromisoformat(progress["run_time"])
        return self._run_stages(is_done.index(False), until, run_time)

    def summary(self) -> DataFrame:
        """Return the row count and, where applicable, the GMV of each table."""
        return summarize_tables(self.warehouse)

    def _run_stages(
        self, start_index: int, until: str, run_time: datetime
    ) -> StageReports:
        feed_folders = (self.transactions_folder, self.merchants_folder)
        warehouse = self.warehouse
        self._keep_restore_point()
        # Reset progress first so that stale tables are never mistaken for this run's output.
        self._save_progress(run_time, STAGES[:start_index])
        reports = {}
        for stage in STAGES[start_index : STAGES.index(until) + 1]:
            reports[stage] = run_stage(
                stage, warehouse, feed_folders, run_time, self.rules
            )
            self._save_progress(run_time, (*STAGES[:start_index], *reports))
            logger.info("Stored the %s stage in %s", stage, warehouse.root)
        return reports

    def _keep_restore_point(self) -> None:
        """Record the current table versions, unless an incomplete run left them inconsistent."""
        progress = _load_state(self.warehouse, _PROGRESS)
        if not progress or STAGES[-1] in progress["finished"]:
            versions = [(*table, self.warehouse.edition(*table)) for table in _TABLES]
            _save_state(
                self.warehouse,
                _RESTORE_POINT,
                {"editions": versions, "progress": progress},
            )

    def _is_stored(self, stage: str) -> bool:
        return all(self.warehouse.is_readable(*table) for table in STAGE_TABLES[stage])

    def _save_progress(self, run_time: datetime, finished: tuple[str, ...]) -> None:
        _save_state(
            self.warehouse,
            _PROGRESS,
            {"run_time": run_time.isoformat(), "finished": finished},
        )


def undo_refresh(warehouse: Warehouse) -> None:
    """Roll back every table to its version before the last refresh, complete or not. Idempotent.

    Consecutive incomplete runs count as one refresh, so the layers are consistent afterwards.
    """
    if not (restore_point := _load_state(warehouse, _RESTORE_POINT)):
        raise FileNotFoundError(f"No refresh has run in {warehouse.root}")
    # Clear progress first so that resuming after an interrupted rollback reruns every stage.
    _save_state(
        warehouse,
        _PROGRESS,
        {"run_time": datetime.now(UTC).isoformat(), "finished": []},
    )
    for layer, table, version in restore_point["editions"]:
        warehouse.restore(layer, table, version)
    _save_state(warehouse, _PROGRESS, restore_point["progress"])
    logger.info("Undid the last refresh of %s", warehouse.root)


def _save_state(warehouse: Warehouse, filename: str, state: dict | None) -> None:
    write_text(warehouse.spark, f"{warehouse.root}/{filename}", json.dumps(state))


def _load_state(warehouse: Warehouse, filename: str) -> dict | None:
    """Load a refresh state file, or return ``None`` if it is missing or partially written."""
    try:
        return json.loads(
            read_text(warehouse.spark, f"{warehouse.root}/{filename}") or ""
        )
    except json.JSONDecodeError:
        return None
