"""Compare each job that has a reference `.sql` file with the result of that query in DuckDB."""

import importlib
import inspect
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import exolake
from exolake.statements import load_statement
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    assert_table_equal,
    create_data_dir,
    get_physical_plan,
    run_sql,
    get_sample_data_dir,
)


def discover_jobs() -> Iterator[Callable]:
    packages = {path.parent for path in Path(exolake.__file__).parent.glob("*/*.sql")}
    for path in sorted(
        path for package in packages for path in package.glob("[a-z]*.py")
    ):
        module = importlib.import_module(f"exolake.{path.parent.name}.{path.stem}")
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if (
                job.__module__ == module.__name__
                and (path.parent / f"{name}.sql").exists()
            ):
                yield job


JOBS = list(discover_jobs())


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": get_sample_data_dir("sf0.001"),
        "odd": create_data_dir(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES),
        "empty": create_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request) -> Iterator[dict]:
    """Yield a (result, plan) future per selected case. Cases are small, so they run in parallel."""

    def run_job(job, data):
        result_df = job(spark.newSession(), folders[data])
        return result_df.toArrow(), get_physical_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {(case["job"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(runs, folders, job, data):
    result, plan = runs[job, data].result()
    assert_table_equal(result, run_sql(folders[data], load_statement(job.__name__)))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_every_sql_file_is_a_job_query_or_dependency():
    job_names = {job.__name__ for job in JOBS}
    dependency_names = {
        name
        for job_name in job_names
        for name in re.findall(r"(\w+) AS \(\n--", load_statement(job_name))
    }
    assert {
        path.stem for path in Path(exolake.__file__).parent.glob("*/*.sql")
    } == job_names | dependency_names
