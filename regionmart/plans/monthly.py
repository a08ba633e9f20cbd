"""The monthly job: ingest, load, transform and test, for every landing folder at once."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from regionmart.ingest.registry import SOURCES
from regionmart.ingest.releases import DEFAULT_RUN_DATE
from regionmart.jobs import job
from regionmart.models.affordability import MART, affordability, store_mart
from regionmart.models.staging import STAGING_MODELS
from regionmart.plans.ingest import IngestRun
from regionmart.plans.raw_load import create_raw_tables, load_run, summarise_loads
from regionmart.quality.checks import run_suite
from regionmart.quality.suite import WAREHOUSE_SUITE
from regionmart.sources.tables import read_table
from regionmart.storage.warehouse import Layer, Warehouse

logger = logging.getLogger(__name__)

PER_FOLDER = ("folder_id",)
TEST_RESULTS = "test_results"


class Stage(StrEnum):
    """The stages of the monthly job, in execution order."""

    INGEST = "ingest"
    LOAD = "load"
    TRANSFORM = "transform"
    TEST = "test"


@dataclass(frozen=True)
class MonthlyJob:
    """The monthly pipeline, whose four stages can be scheduled as separate tasks.

    Stages share state only through persisted output, and each overwrites its own. A stage can
    therefore run in a new session, and a job interrupted at any point is safe to rerun.
    """

    warehouse: Warehouse
    data_dir: str
    run_date: date = DEFAULT_RUN_DATE

    def run(self, *stages: Stage) -> None:
        """Run the given stages, or all stages if none are given."""
        handlers = dict(
            zip(Stage, (self._ingest, self._load, self._transform, self._test))
        )
        for stage in stages or Stage:
            logger.info("Starting the %s stage for %s", stage, self.run_date)
            handlers[stage]()

    def result(self, stage: Stage) -> DataFrame:
        """Return a stage's output: file choices, the load summary, the mart or test results."""
        if stage == Stage.TRANSFORM:
            return self.warehouse.read(Layer.MARTS, MART)
        if stage == Stage.TEST:
            return self.warehouse.read(Layer.AUDIT, TEST_RESULTS)
        run = IngestRun(self.warehouse, self.run_date)
        return summarise_loads(run) if stage == Stage.LOAD else run.all_choices()

    def _ingest(self) -> None:
        """Land the selected workbooks. Unavailable ones are recorded and skipped."""
        IngestRun(self.warehouse, self.run_date).land(self.data_dir)

    def _load(self) -> None:
        """Refresh the raw tables from the landed workbooks."""
        create_raw_tables(self.warehouse)
        load_run(IngestRun(self.warehouse, self.run_date))

    def _transform(self) -> None:
        """Publish the staging views and write the mart."""
        store_mart(
            self.warehouse, affordability(*self._publish_staging(), scope=PER_FOLDER)
        )

    def _test(self) -> None:
        """Run the data tests and write the results per folder. Failed tests don't remove rows."""
        warehouse = self.warehouse
        models = {MART: warehouse.read(Layer.MARTS, MART)}
        if not warehouse.has(Layer.MARTS, MART):
            # Without a persistent catalog, a new session can read the tables but not the views.
            self._publish_staging()
        for model in STAGING_MODELS:
            models[model.name] = warehouse.read(Layer.STAGING, model.name)
        files = read_table(warehouse.spark, self.data_dir, "workbook_files")
        results = run_suite(
            models, WAREHOUSE_SUITE, files.select(*PER_FOLDER).distinct()
        )
        stored_results = warehouse.store(Layer.AUDIT, TEST_RESULTS, results)
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%d data tests failed", stored_results.where("NOT passed").count()
            )

    def _publish_staging(self) -> list[DataFrame]:
        create_raw_tables(self.warehouse)
        return [
            model.publish(self.warehouse, SOURCES[model.source].target, PER_FOLDER)
            for model in STAGING_MODELS
        ]


@job
def monthly_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build, test and return the affordability mart from every folder's landed workbooks.

    Runs ingest, load, transform and test, in that order. Aggregations and joins are scoped to each
    folder, unavailable sources are skipped, and failed tests are recorded without removing rows.
    """
    monthly_job = MonthlyJob(Warehouse(spark, location), data_dir, run_date)
    monthly_job.run()
    return monthly_job.result(Stage.TRANSFORM)


@job
def monthly_stage(
    spark: SparkSession,
    data_dir: str,
    location: str,
    stage: Stage,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run one stage of the monthly job as a scheduler task and return its output."""
    monthly_job = MonthlyJob(Warehouse(spark, location), data_dir, run_date)
    monthly_job.run(stage)
    return monthly_job.result(stage)
