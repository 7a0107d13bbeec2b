"""Scheduled, resumable pipeline run: import both feeds, audit, build and publish."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from macrofolio.models.countries import CountryLookup
from macrofolio.models.marts import INDICATOR_FACTS, RISK_MART, RISK_SCHEMA
from macrofolio.operators.frames import create_literal_df
from macrofolio.plans.build import build_marts, build_staging
from macrofolio.plans.landing import land_indicators, land_projects
from macrofolio.plans.publishing import publish_marts, refresh_mart_catalog
from macrofolio.quality.audit import AuditFailedError, audit_report, enforce_audit
from macrofolio.settings import RUN_YEAR
from macrofolio.sources.files import Journal, Record
from macrofolio.sources.readers import Source, read_raw
from macrofolio.sources.warehouse import Warehouse
from macrofolio.steps import with_retries

log = logging.getLogger(__name__)

CATALOG_RETRIES = 2


class RunStoppedError(RuntimeError):
    """Raised when a run attempt is stopped intentionally."""


class PipelineRun:
    """A single run from the feeds to the published marts, with progress persisted in the output.

    Each step is idempotent and reads the stored output of earlier steps, so a run interrupted at
    any point can resume from the first incomplete step.
    """

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        run_year: int = RUN_YEAR,
        database: str | None = None,
        before_marts: Callable[[], None] = lambda: None,
    ):
        self._spark = warehouse.spark
        self._source = source
        self._warehouse = warehouse
        self._run_year = run_year
        self._database = database
        self._before_marts = before_marts
        self._journal = Journal(self._spark, f"{warehouse.root}/_runs")
        self._steps: dict[str, Callable[[], int]] = {
            "land_projects": self._land_projects,
            "land_indicators": self._land_indicators,
            "audit": self._audit,
            "build": self._build,
            "publish": self._publish,
        }

    def execute(self, resume: bool = False) -> None:
        """Run all steps. With ``resume``, skip completed steps if the last run is unfinished.

        If a step fails, the failure is recorded and its exception propagates.
        """
        progress = self._begin(resume)
        for name, step in self._steps.items():
            if name in progress["steps"]:
                log.info("%s was done in an earlier attempt", name)
                continue
            result = {"status": "failed"}
            try:
                result = {
                    "status": "done",
                    "attempt": progress["attempt"],
                    "row_count": step(),
                }
            except AuditFailedError as exc:
                result["row_count"] = len(exc.failed)
                raise
            finally:
                log.info("%s: %s", name, result)
                progress["steps"][name] = result
                self._journal.add(progress)

    def report(self) -> DataFrame:
        """Return the recorded progress of the last run, one row per step."""
        steps = (self._journal.latest() or {}).get("steps", {})
        results = {name: steps.get(name, {"status": "skipped"}) for name in self._steps}
        return create_literal_df(
            self._spark,
            [
                (name, result["status"], result.get("attempt"), result.get("row_count"))
                for name, result in results.items()
            ],
            "step string, status string, attempt int, row_count bigint",
        )

    def _begin(self, resume: bool) -> Record:
        progress = {"run_year": self._run_year, "attempt": 1, "steps": {}}
        previous_run = self._journal.latest() if resume else None
        steps = previous_run["steps"] if previous_run else {}
        completed_steps = {
            name: step for name, step in steps.items() if step["status"] == "done"
        }
        if previous_run and completed_steps.keys() != self._steps.keys():
            if previous_run["run_year"] != self._run_year:
                raise ValueError(
                    f"the run to resume is for the year {previous_run['run_year']}"
                )
            progress |= {
                "attempt": previous_run["attempt"] + 1,
                "steps": completed_steps,
            }
        self._journal.add(progress)
        return progress

    def _land_projects(self) -> int:
        return land_projects(self._spark, self._source, self._warehouse.root).count()

    def _land_indicators(self) -> int:
        return land_indicators(self._spark, self._source, self._warehouse.root).count()

    def _audit(self) -> int:
        enforce_audit(audit_report(read_raw(self._spark, self._warehouse.root)))
        return 0

    def _build(self) -> int:
        raw_tables = read_raw(self._spark, self._warehouse.root)
        countries = CountryLookup.read(self._spark, self._source)
        staging_models = build_staging(raw_tables, countries, self._warehouse)
        self._before_marts()
        marts = build_marts(staging_models, countries, self._warehouse, self._run_year)
        return marts[INDICATOR_FACTS].count()

    def _publish(self) -> int:
        publish_marts(self._warehouse, self._database)
        row_count = self._warehouse.read(RISK_MART).count()
        try:
            with_retries(
                lambda: refresh_mart_catalog(self._spark, self._warehouse.root),
                CATALOG_RETRIES,
                0,
            )
        except Exception:
            log.exception("the marts are published, but their catalog is out of date")
        return row_count


def run_end_to_end(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_year: int = RUN_YEAR,
    database: str | None = None,
    resume: bool = False,
    enforce: bool = False,
) -> DataFrame:
    """Run the full pipeline on both feeds: import, audit, build and publish.

    Returns the stored risk mart. If the audit fails, the run is marked as failed before anything
    is built and an empty DataFrame is returned. With ``enforce``, which the CLI sets, the error is
    raised instead.

    With ``resume``, an unfinished run in ``output`` continues from its first incomplete step.
    Completed imports are not rerun, so do not use it after fixing a feed that failed the audit.
    """
    warehouse = Warehouse(spark, output)
    try:
        PipelineRun(source, warehouse, run_year, database).execute(resume)
    except AuditFailedError as exc:
        if enforce:
            raise
        log.error("nothing is built: %s", exc)
        return create_literal_df(spark, [], RISK_SCHEMA)
    return warehouse.read(RISK_MART)


def resume_run_after_stop(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Simulate failure recovery by stopping a run between staging and marts, then resuming it.

    Returns one row per step with its status, the attempt that completed it and its row count. To
    recover from a real failure, call :func:`run_end_to_end` with ``resume``.
    """

    def simulate_failure() -> None:
        raise RunStoppedError("stopped after staging")

    warehouse = Warehouse(spark, output)
    with suppress(RunStoppedError, AuditFailedError):
        PipelineRun(
            source, warehouse, run_year, before_marts=simulate_failure
        ).execute()
    resumed_run = PipelineRun(source, warehouse, run_year)
    with suppress(AuditFailedError):
        resumed_run.execute(resume=True)
    return resumed_run.report()
