"""Test the generic operators against brute-force results, with hot keys, ties, nulls and cycles."""

import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from exolake.operators.columns import (
    MissingColumnsError,
    conform_to_schema,
    require_columns,
)
from exolake.operators.graphs import connected_components, resolve_chains
from exolake.operators.keys import insert_if_absent, keep_first, keep_last
from exolake.operators.least_squares import (
    lists_to_matrix,
    compute_gram_matrices,
    solve_ridge,
)
from exolake.operators.one_edit import find_one_edit_pairs
from exolake.operators.ranking import top_n_per_group, with_position
from exolake.schemas import FLOAT, INT, TEXT, build_schema
from exolake.storage.scratch import materialize
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    collect_shuffle_columns,
    table,
)


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="The file lacks the required columns: b, c"
    ):
        require_columns(table(spark, "A int"), ["a", "b", "c"], "The file")


def test_conform_to_schema_adds_casts_and_drops_columns(spark):
    df = table(spark, "`odd.extra` int, year double", (1, 2020.0), (2, float("nan")))
    conformed_df = conform_to_schema(df, build_schema(name=TEXT, year=INT, mass=FLOAT))
    assert conformed_df.dtypes == [
        ("name", "string"),
        ("year", "int"),
        ("mass", "float"),
    ]
    assert collect_sorted_rows(conformed_df) == [(None, None, None), (None, 2020, None)]


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = table(
        spark,
        "a long, key string, b long, value string",
        (2, "k", 1, "last"),
        (1, "k", 9, "middle"),
        (1, "k", None, None),
        (5, None, 5, "nameless"),
    )
    null_key_row = (5, None, 5, "nameless")
    assert collect_sorted_rows(keep_first(df, ["key"], ["a", "b"])) == [
        (1, "k", None, None),
        null_key_row,
    ]
    assert collect_sorted_rows(keep_last(df, ["key"], ["a", "b"])) == [
        (2, "k", 1, "last"),
        null_key_row,
    ]


def test_insert_if_absent_preserves_existing_rows(spark):
    target_df = table(spark, "key int, value string", (1, None))
    batch_df = table(spark, "value string, key int", ("new", 1), ("new", 2))
    assert collect_sorted_rows(insert_if_absent(target_df, batch_df, "key")) == [
        (1, None),
        (2, "new"),
    ]


@pytest.mark.parametrize("within", [[], ["star"]])
def test_row_numbers_are_exact_across_range_partitions(spark, within):
    rng = random.Random(2)
    stars = ["hot"] * 5 + [None] * 3 + ['"odd"', "\U0001f30d"]
    axes = [None, None, -1.0, 0.0, 0.1, 0.1, 0.1, float("inf")]
    rows = [
        (rng.choice([*stars, f"s{n % 500}"]), rng.choice(axes), f"é\\{n}")
        for n in range(6000)
    ]
    expected, group_counts = {}, defaultdict(int)
    for star, _, name in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])
    ):
        group_counts[star if within else None] += 1
        expected[name] = group_counts[star if within else None]

    planets_df = table(
        spark, "star string, axis float, name string", *rows
    ).repartition(5)
    numbered_df = with_position(
        planets_df, "place", ["axis", "name"], within, largest_window=250
    )
    assert {row.name: row.place for row in numbered_df.collect()} == expected
    assert "_slice" in get_physical_plan(numbered_df)
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_skewed_groups_are_detected_without_shuffling_on_group_key(spark, monkeypatch):
    materialized_dfs = {}

    def spy_materialize(df, label):
        materialized_dfs[label] = df
        return materialize(df, label)

    monkeypatch.setattr("exolake.operators.ranking.materialize", spy_materialize)
    stars = [None, "", *(f"hot{n}" for n in range(20))] * 101 + [
        f"s{n}" for n in range(2000)
    ] * 2
    planets_df = table(spark, "number int, star string", *enumerate(stars))
    numbered_df = with_position(
        planets_df, "place", ["number"], ["star"], largest_window=100
    )
    expected_row_number = F.row_number().over(
        Window.partitionBy("star").orderBy("number")
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        planets_df.withColumn("place", expected_row_number)
    )
    (shuffle_columns,) = collect_shuffle_columns(materialized_dfs["large-groups"])
    assert "star" not in shuffle_columns
    # A few small groups are included because they share a hash bucket with a large group.
    range_partitioned_keys = {
        star for (star,) in collect_sorted_rows(materialized_dfs["ranges"], "star")
    }
    assert set(stars[:22]) < range_partitioned_keys and len(range_partitioned_keys) < 50


def test_row_numbers_are_exact_with_nondeterministic_input_order(spark):
    # The shuffle sends different rows to each task on every attempt, as a cluster retry might.
    df = spark.range(5000).repartition(
        7, F.expr("reflect('java.lang.System', 'nanoTime')")
    )
    numbered_df = with_position(df, "place", ["id"], largest_window=100)
    assert (
        collect_sorted_rows(numbered_df)
        == collect_sorted_rows(numbered_df.where("true"))
        == [(n, n + 1) for n in range(5000)]
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("parity", F.col("id") % 2)
    top_df = top_n_per_group(df, "rank", 2, [F.desc("id")], ["parity"])
    assert collect_sorted_rows(top_df) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    with pytest.raises(ValueError, match="at most"):
        top_n_per_group(df, "rank", 10**6, ["id"], ["parity"])


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_one_edit_pairs_match_brute_force(spark):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product("a\U0001f30d1", repeat=length)
    ]
    left = texts[::2] + texts[1:8:2]
    right = texts[1::2]
    expected = sorted(
        (a, b) for a, b in product(left, right) if edit_distance(a, b) == 1
    )
    long_pair = ("z" * 3000 + "x", "z" * 3000 + "y")
    pairs_df = find_one_edit_pairs(
        table(spark, "id long, text string", *enumerate([*left, long_pair[0]])),
        table(spark, "id long, text string", *enumerate([*right, long_pair[1]])),
    )
    assert collect_sorted_rows(pairs_df, "left.text", "right.text") == sorted(
        [*expected, long_pair]
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(3)
    edges = {f"n{n}": f"n{rng.randrange(210)}" for n in range(200)}
    edges |= dict(pairwise(f"long{n}" for n in range(70)))
    edges |= {"self": "self", "a": "b", "b": "c", "c": "a", "into loop": "a"}

    def traverse_chain(source):
        path = [source]
        while path[-1] in edges:
            if edges[path[-1]] in path:
                return source, None, None, True
            path.append(edges[path[-1]])
        return source, path[-1], len(path) - 1, False

    resolved_df = resolve_chains(
        table(spark, "source string, target string", *edges.items())
    )
    assert collect_sorted_rows(resolved_df) == [
        traverse_chain(source) for source in sorted(edges)
    ]


@pytest.mark.parametrize("links_per_batch", ["1", "10000"])
def test_connected_components_match_naive_set_union(spark, settings, links_per_batch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    rng = random.Random(4)
    edges = [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)]
    edges += [
        *pairwise(f"path{n}" for n in range(200)),
        *(("hub", f"s{n}") for n in range(200)),
    ]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, {a}) | expected.get(b, {b})
        expected |= dict.fromkeys(merged, merged)

    actual = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(table(spark, "a string, b string", *edges))
    ):
        actual[component].append(node)
    assert {tuple(nodes) for nodes in actual.values()} == {
        tuple(sorted(nodes)) for nodes in expected.values()
    }
    assert all(component in nodes for component, nodes in actual.items())


def test_gram_matrix_regression_matches_direct_least_squares(spark):
    examples = np.random.default_rng(5).normal(size=(300, 4))
    rows = [(n % 3, example.tolist()) for n, example in enumerate(examples)]

    def build_design_matrices(batch):
        folds = batch["fold"].to_numpy()
        values = lists_to_matrix(batch["values"])
        return [(fold, values[folds == fold]) for fold in set(folds)]

    examples_df = table(spark, "fold int, values array<double>", *rows).repartition(4)
    gram_matrices = compute_gram_matrices(examples_df, build_design_matrices)
    train_examples = examples[np.arange(300) % 3 != 1]
    expected = np.linalg.lstsq(train_examples[:, :-1], train_examples[:, -1])[0]
    assert solve_ridge(
        [gram_matrices[0], gram_matrices[2]], np.zeros(3)
    ) == pytest.approx(expected)
