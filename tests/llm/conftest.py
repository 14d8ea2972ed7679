"""Fixture for inspecting the intermediate tables that an operator writes."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan

pytest.register_assert_rewrite("tests.llm.corpus")


class ScratchTableRecorder(dict):
    """Map each label to its latest scratch table. `plans` holds all physical plans per label."""

    def __init__(self):
        super().__init__()
        self.plans = {}

    def used_python(self) -> bool:
        return any(
            re.search("Python|Pandas|Arrow|RDD", plan) for plan in self.plans.values()
        )


@pytest.fixture
def written(spark, monkeypatch) -> ScratchTableRecorder:
    recorder = ScratchTableRecorder()
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        original_write(writer, path)
        label = path.rpartition("/")[2].rpartition("-")[0]
        recorder[label] = spark.read.schema(writer._df.schema).parquet(path)
        recorder.plans[label] = recorder.plans.get(label, "") + get_physical_plan(
            writer._df
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return recorder
