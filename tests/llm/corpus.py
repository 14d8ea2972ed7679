"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pytest import approx

from tests.support import make_arrow_table, table

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# Names that collide with the operators' internal or output columns, including case variants,
# plus one name that requires quoting.
COLLIDING_COLUMNS = [
    "row",
    "id_key",
    "text_key",
    "count",
    "digest",
    "spans",
    "Score",
    "kept",
    "odd.name",
]


def prose(seed: object, words: int = 80) -> str:
    """Generate deterministic synthetic text. Texts from different seeds share no passages."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding a null `lang` and `COLLIDING_COLUMNS`."""
    extra_cols = [F.lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS]
    return table(spark, SCHEMAS["documents"], *rows).select(
        "*", F.lit(None).cast("string").alias("lang"), *extra_cols
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, label) rows."""
    return table(spark, "doc_id long, label int", *rows)


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to `data_dir` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = make_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_preserves_input_columns(row, replaced: Iterable[str] = ()) -> None:
    """Assert that `COLLIDING_COLUMNS` keep their input values, except for those in `replaced`."""
    assert all(
        row[name] == f"own {name}" for name in COLLIDING_COLUMNS if name not in replaced
    )


def assert_gradients(
    parameters: dict, gradients: dict, loss_fn: Callable[[], float]
) -> None:
    """Check each gradient against a central finite difference along a random direction."""
    rng = np.random.default_rng(0)
    for name, gradient in gradients.items():
        original = parameters[name]
        direction = rng.normal(size=gradient.shape)
        losses = []
        for step in (1e-3, -1e-3, 0):
            parameters[name] = original + step * direction
            losses.append(loss_fn())
        slope = (losses[0] - losses[1]) / 2e-3
        assert np.sum(gradient * direction) == approx(slope, rel=0.02, abs=1e-5), name
