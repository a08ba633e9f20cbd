"""Tests that every job has scalable plans and matches its SQL spec on sample, edge-case and empty data."""

from __future__ import annotations

import inspect
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path
from unittest import mock

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrameWriter

from regionmart.jobs import all_jobs
from regionmart.specifications import has_specification
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    get_sample_dir,
    query_expected_rows,
)

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if all(
        p.default is not p.empty
        for p in list(inspect.signature(job).parameters.values())[2:]
    )
}
DOCUMENTATION = Path(__file__).parents[1] / "docs" / "jobs.md"
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "BatchEvalPython",
    "CollectLimit",
)

# Query planning dominates the runtime on tables this small, so run several jobs concurrently.
MAX_CONCURRENT_JOBS = 5

# A Spark local property, so that it is inherited by any threads a job starts.
RUNNING_JOB_PROPERTY = "regionmart.tests.job"


@dataclass
class JobRun:
    data_dir: str
    types: dict[str, str]
    rows: list
    plans: list[str]


@pytest.fixture(scope="module", params=["sample", "odd_dir", "empty_dir"])
def runs(request: pytest.FixtureRequest, spark) -> Iterator[dict[str, Future[JobRun]]]:
    is_sample = request.param == "sample"
    data_dir = (
        get_sample_dir("sf0.01")
        if is_sample
        else request.getfixturevalue(request.param)
    )

    write_plans: dict[str, list[str]] = {name: [] for name in JOBS}

    def capture_and_write(writer, path, original_write=DataFrameWriter.parquet) -> None:
        if is_sample:
            name = spark.sparkContext.getLocalProperty(RUNNING_JOB_PROPERTY)
            write_plans[name].append(get_physical_plan(writer._df))
        original_write(writer, path)

    def run_job(name: str) -> JobRun:
        spark.sparkContext.setLocalProperty(RUNNING_JOB_PROPERTY, name)
        result_df = JOBS[name](spark, data_dir)
        rows = result_df.collect()
        return JobRun(
            data_dir,
            dict(result_df.dtypes),
            rows,
            [*write_plans[name], get_physical_plan(result_df)],
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    selected_jobs = dict.fromkeys(
        case["name"] for case in cases if case["runs"] == request.param
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_specification, JOBS)))
def test_result_matches_spec(runs, name):
    run = runs[name].result()
    columns, expected = query_expected_rows(name, run.data_dir)
    assert list(run.types) == columns
    assert_same_rows(run.rows, expected)


@pytest.mark.skipif(
    not DOCUMENTATION.exists(), reason="The documentation isn't in this copy."
)
@pytest.mark.parametrize("name", JOBS)
def test_schema_matches_documentation(runs, name):
    text = DOCUMENTATION.read_text(encoding="utf-8")
    documented_schema = re.search(rf"### {name}\n[^#]*Returns: `([^`]*)`", text)[1]
    columns = [tuple(column.split()) for column in documented_schema.split(",")]
    assert list(runs[name].result().types.items()) == columns


@pytest.mark.parametrize("name", JOBS)
def test_write_and_result_plans_have_no_unscalable_operators(runs, name):
    plans = "".join(runs[name].result().plans)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []
