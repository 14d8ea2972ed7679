"""Shared Spark session fixtures."""

from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from exolake.session import build_session

pytest.register_assert_rewrite("tests.support")

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kolkata",
    # Tuned for running a large number of very small jobs.
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Start outside the checkout so that, as on a cluster, workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
