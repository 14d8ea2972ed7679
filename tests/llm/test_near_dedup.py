"""Test weighted MinHash deduplication against exact all-pairs weighted Jaccard similarity."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from exolake.llm import queries
from exolake.llm.near_dedup import (
    MatchConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from exolake.llm.text_arrays import mix64
from exolake.llm.weighted_sampling import Sampler
from tests.llm.corpus import assert_preserves_input_columns, documents, prose
from tests.support import collect_sorted_rows, get_sample_data_dir


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    """Return the expected (doc_id, class_id) for each row. Document IDs must be distinct."""
    counts = {}
    for _, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        counts[text] = Counter(tuple(words[start : start + 5]) for start in starts)
    texts_by_shingle = defaultdict(list)
    for text, shingles in counts.items():
        for shingle in shingles:
            texts_by_shingle[shingle].append(text)
    total_weights = Counter()
    shared_weights = Counter()
    shared_counts = Counter()
    for shingle, texts in texts_by_shingle.items():
        idf = 1 + math.log((1 + len(counts)) / (1 + len(texts)))
        total_weights.update({text: idf * counts[text][shingle] for text in texts})
        for a, b in combinations(texts, 2):
            shared_weights[a, b] += idf * min(counts[a][shingle], counts[b][shingle])
            shared_counts[a, b] += min(counts[a][shingle], counts[b][shingle])
    clusters = {text: {text} for text in counts}
    for (a, b), overlap in shared_weights.items():
        tfidf_jaccard = overlap / (total_weights[a] + total_weights[b] - overlap)
        count_jaccard = shared_counts[a, b] / (
            counts[a].total() + counts[b].total() - shared_counts[a, b]
        )
        if max(tfidf_jaccard, count_jaccard) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    min_id_by_text = dict(
        sorted(((text, doc_id) for doc_id, text in rows), reverse=True)
    )
    return sorted(
        (doc_id, min(map(min_id_by_text.get, clusters[text]))) for doc_id, text in rows
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(2)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [20, 3000])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = mix64(np.arange(1, size + 1, dtype=np.uint64))
    a, b = rng.uniform(0.2, 30, (2, size)).astype(np.float32)
    b[: size // 10] = 0
    sampler = Sampler.of(2000)
    collision_rate = np.mean(
        sampler.sample(elements, a) == sampler.sample(elements[b > 0], b[b > 0])
    )
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04
    )


def test_large_group_is_tiled_without_losing_matches(spark, written):
    chained_edits = [prose("chain", 300)]
    for seed in range(40):
        chained_edits.append(apply_random_edits(chained_edits[-1], 1 + seed % 4, seed))
    variants = [
        apply_random_edits(prose("cloud", 200), seed % 6, seed) for seed in range(150)
    ]
    rows = list(enumerate([*variants, *chained_edits, *map(prose, range(260))]))
    config = MatchConfig(block_words=9000, tile_texts=12)
    result_df = find_near_duplicates(documents(spark, rows), config)
    expected = brute_force_near_dedup(rows)
    assert 262 < len({class_id for _, class_id in expected}) < 400
    assert collect_sorted_rows(result_df, "doc_id", "class_id") == expected
    tile_counts_df = written["neighbourhoods"].groupBy("leader", "tile").count()
    assert max(row["count"] for row in tile_counts_df.collect()) < 30


@pytest.mark.parametrize("copies", [1, 30, 600])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, copies):
    texts = [prose("original", 200)]
    for copy in range(copies):
        # Replacing four words changes at most 20 of 196 shingles, so similarity stays above 0.81.
        words = texts[0].split()
        for position in random.Random(copy).sample(range(200), 4):
            words[position] = f"edit{copy}"
        texts.append(" ".join(words))
    rows = list(enumerate([*texts, *map(prose, range(100))]))
    result_df = find_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "class_id") == [
        (n, n if n > copies else 0) for n, _ in rows
    ]


def test_shared_boilerplate_causes_no_false_positives_or_negatives(spark):
    footer = prose("footer", 200)
    rows = [(n, f"{prose(n, 190)} {footer}") for n in range(200)]
    result_df = find_near_duplicates(documents(spark, [*rows, (200, prose(0, 190))]))
    assert collect_sorted_rows(result_df, "doc_id", "class_id") == [
        *((n, n) for n in range(200)),
        (200, 0),
    ]


def test_handles_edge_case_rows(spark):
    text, long_text = prose(1), prose("long", 200_000)
    rows = [
        (2, text),
        (2, text),
        (None, text.upper().replace(" ", ", ")),
        (2, "tiny text"),
        (3, "Tiny text!"),
        (4, "tiny"),
        (5, None),
        (6, ""),
        (7, "..."),
        (8, long_text),
        (9, apply_random_edits(long_text, 500, 0)),
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "class_id", "class_size", "kept"
    ) == [
        (None, 2, 3, False),
        (2, 2, 2, True),
        (2, 2, 3, True),
        (2, 2, 3, True),
        (3, 2, 2, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
    ]
    assert_preserves_input_columns(result_df.first(), replaced=["kept"])
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (2,),
        (2,),
        (4,),
        (5,),
        (7,),
        (8,),
    ]
    assert_preserves_input_columns(deduplicated_df.first())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, prose(1)), (2, prose(2))]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_job_matches_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = brute_force_near_dedup(
        collect_sorted_rows(queries.read(spark, data_dir), "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.near_dedup(spark, data_dir), "doc_id", "class_id")
        == expected
    )
