"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Exact duplicates are removed first, so they neither add work nor lower any IDF weight.
2. Each text is weighted (`shingle_weights`) and sampled (`weighted_sampling`). A text with too many
   unique shingles cannot reach the threshold with any other text, and is pruned here.
3. Texts that share an LSH band are candidates. The most representative text of each bucket is its
   leader, and all buckets with the same leader form a candidate group.
4. Each task verifies one tile of a candidate group by exact weighted Jaccard similarity, and emits
   one edge per text. The leader is replicated to every tile, so a large group of true duplicates
   takes linear work. Texts not connected to their leader are then compared with all other tiles, so
   no edge is missed.
5. The connected components of the edges are the clusters.

Near duplicates lower the IDF of their shared shingles but not that of their edits, so their TF-IDF
similarity drops as their number grows. To compensate, each text is also sampled with its IDFs capped
at the median, and candidates are also verified by shingle counts, which are corpus-independent.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exolake.llm.documents import (
    DOC_KEY,
    join_doc_results,
    with_doc_key,
    unpack_with_results,
)
from exolake.llm.shingle_weights import (
    ShingleVectors,
    cap_idf_at_median,
    map_weighted_blocks,
    word_hashes,
)
from exolake.llm.text_arrays import Ragged
from exolake.llm.weighted_sampling import Sampler, hash_bands
from exolake.operators.graphs import connected_components
from exolake.operators.joins import skew_join
from exolake.storage.scratch import materialize, materialize_large

_SIMILARITY_MEASURES = ("weights", "counts")
_SKETCH_SCHEMA = (
    "digest string, shingles binary, weights binary, total_weights double, shared_weights double, "
    "counts binary, total_counts double, shared_counts double, bands array<long>"
)
_TILE_SHINGLES = 2**19
# Allows for floating-point error, so that a similarity exactly at the threshold is a match.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for near-duplicate matching.

    The default LSH bands miss 1 in 20,000 pairs whose sampled weights are right at the threshold.
    `block_words` and `tile_texts` only control the amount of work per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5
    block_words: int = 2**19
    tile_texts: int = 256


def find_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `class_id` (the smallest id in the cluster), `class_size` (its row count) and `kept`.

    A cluster is a connected component of pairs whose similarity reaches the threshold, by either
    TF-IDF weights or shingle counts. Case and punctuation are ignored. A text without words matches
    only identical texts, and null is treated as empty. One document per cluster is kept: the one
    with the smallest id, with ties broken by the smallest text hash.
    """
    clustered = join_doc_results(docs, _cluster_documents(docs, config))
    return unpack_with_results(
        clustered, {name: F.col(name) for name in ("class_id", "class_size", "kept")}
    )


def drop_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return exactly one unchanged row per cluster, even if the kept row is duplicated."""
    kept_docs = _cluster_documents(docs, config).where("kept")
    unique_docs = with_doc_key(docs).drop("text").dropDuplicates(list(DOC_KEY))
    return unpack_with_results(
        unique_docs.join(kept_docs, list(DOC_KEY), "left_semi"), {}
    )


def _cluster_documents(docs: DataFrame, config: MatchConfig) -> DataFrame:
    hashed_docs = with_doc_key(docs).withColumn(
        "digest", F.substring(F.sha2("text", 256), 1, 32)
    )
    members = materialize(
        hashed_docs.groupBy(*DOC_KEY, "row.doc_id", "digest").count(), "members"
    )
    unique_texts = hashed_docs.select(
        "digest", word_hashes(F.col("text")).alias("words")
    ).distinct()
    sketches = map_weighted_blocks(
        materialize_large(unique_texts, "texts"),
        lambda block, vectors: _compute_sketches(block, vectors, config),
        _SKETCH_SCHEMA,
        config.shingle_words,
        config.block_words,
    )
    edges = _find_verified_edges(materialize_large(sketches, "sketches"), config)

    components = connected_components(edges).toDF("digest", "group")
    members = skew_join(members, components, "digest")
    members = members.withColumn("group", F.coalesce("group", "digest")).drop("digest")
    members = materialize(members, "classes")
    clusters = members.groupBy("group").agg(
        F.min(F.struct(*DOC_KEY, "doc_id")).alias("first"),
        F.sum("count").alias("class_size"),
    )
    return skew_join(members, clusters, "group", "inner").select(
        *DOC_KEY,
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.struct(*DOC_KEY, "doc_id") == F.col("first")).alias("kept"),
    )


def _compute_sketches(
    block: pa.Table, vectors: ShingleVectors, config: MatchConfig
) -> pa.Table:
    """Return the LSH bands and shared-shingle vectors of the texts that can reach the threshold."""
    shingles, weights, counts, is_shared = vectors
    columns = {
        "digest": block["digest"],
        "shingles": shingles.where(is_shared).to_arrow(),
    }
    can_match = np.zeros(len(block), bool)
    for measure, values in zip(_SIMILARITY_MEASURES, (weights, counts), strict=True):
        totals = shingles.sums(values)
        shared_totals = shingles.sums(values * is_shared)
        can_match |= (totals > 0) & (
            shared_totals >= (config.threshold - _TOLERANCE) * totals
        )
        columns |= {
            measure: Ragged(values, shingles.offsets).where(is_shared).to_arrow(),
            f"total_{measure}": totals,
            f"shared_{measure}": shared_totals,
        }
    sampler = Sampler.of(config.bands * config.samples_per_band)

    def compute_bands(row: int) -> np.ndarray:
        row_slice = slice(*shingles.offsets[row : row + 2])
        weightings = weights[row_slice], cap_idf_at_median(
            weights[row_slice], counts[row_slice]
        )
        signatures = (
            sampler.sample(shingles.values[row_slice], weighting)
            for weighting in weightings
        )
        return np.unique(
            [hash_bands(signature, config.bands) for signature in signatures]
        )

    bands = [compute_bands(row) for row in np.flatnonzero(can_match)]
    table = pa.table(columns).filter(can_match)
    return table.append_column("bands", pa.array(bands, pa.list_(pa.int64())))


def _find_verified_edges(sketches: DataFrame, config: MatchConfig) -> DataFrame:
    """Return digest edges (a, b) with the same connectivity as all matching candidate pairs."""
    tiled = materialize(_tile_candidate_groups(sketches, config), "neighbourhoods")
    is_leader = F.col("digest") == F.col("leader")

    def verify_tiles(candidates: DataFrame, *tile_cols: str) -> DataFrame:
        with_vectors = skew_join(candidates, sketches.drop("bands"), "digest", "inner")
        verified = with_vectors.groupBy("leader", *tile_cols).applyInArrow(
            lambda tile: _cluster_tile(tile, config.threshold),
            "leader string, digest string, root string",
        )
        return materialize_large(verified, "verified")

    replicated_leaders = tiled.where(is_leader).withColumn(
        "tile", _explode_range("tiles")
    )
    tile_members = tiled.where(~is_leader).unionByName(replicated_leaders)
    roots = verify_tiles(
        tile_members.withColumns({"root": F.col("digest"), "probes": F.lit(True)}),
        "tile",
    )

    multi_tile_members = tiled.where((F.col("tiles") > 1) & ~is_leader).join(
        roots, ["leader", "digest"]
    )
    multi_tile_members = materialize(multi_tile_members, "split-neighbourhoods")
    unmatched = multi_tile_members.where(F.col("root") != F.col("leader"))
    if not unmatched.isEmpty():
        roots = roots.union(
            verify_tiles(
                _assign_probes_to_tiles(
                    unmatched, multi_tile_members, config.tile_texts
                ),
                "tile",
                "party",
            )
        )
    return roots.where(F.col("digest") != F.col("root")).selectExpr(
        "digest AS a", "root AS b"
    )


def _tile_candidate_groups(sketches: DataFrame, config: MatchConfig) -> DataFrame:
    """Hash-partition each `leader`'s candidates, including the leader itself, into `tiles` tiles.

    Each row also has the candidate's `digest` and `size`. The leader is the text with the lowest
    mean IDF, which in a group of near duplicates is the least edited one. A text is pruned from a
    bucket if its shared shingles are not enough to match even the smallest text in that bucket.
    """
    band_entries = sketches.select(
        "digest",
        (F.length("shingles") / 8).alias("size"),
        (F.col("total_counts") / F.col("total_weights")).alias("typical"),
        *(
            f"{prefix}_{measure}"
            for prefix in ("total", "shared")
            for measure in _SIMILARITY_MEASURES
        ),
        F.explode("bands").alias("band"),
    )
    buckets = band_entries.groupBy("band").agg(
        F.max(F.struct("typical", "digest"))["digest"].alias("leader"),
        F.count("*").alias("texts"),
        *(
            F.min(f"total_{measure}").alias(f"least_{measure}")
            for measure in _SIMILARITY_MEASURES
        ),
    )
    overlap_upper_bounds = (
        F.col(f"shared_{measure}")
        / (F.col(f"total_{measure}") + F.col(f"least_{measure}"))
        for measure in _SIMILARITY_MEASURES
    )
    candidates = skew_join(
        band_entries, buckets.where(F.col("texts") > 1), "band", "inner"
    )
    candidates = candidates.where(
        F.greatest(*overlap_upper_bounds) >= _min_overlap_fraction(config.threshold)
    )
    candidates = materialize(
        candidates.select("leader", "digest", "size").distinct(), "candidates"
    )
    tile_counts = candidates.groupBy("leader").agg(
        _required_tile_count(config.tile_texts).alias("tiles")
    )
    tile_id = F.pmod(F.xxhash64("digest"), F.col("tiles"))
    return skew_join(candidates, tile_counts, "leader", "inner").withColumn(
        "tile", tile_id
    )


def _assign_probes_to_tiles(
    unmatched: DataFrame, members: DataFrame, texts_per_tile: int
) -> DataFrame:
    """Split each leader's unmatched texts into batches (`party`) and pair each with every tile."""
    batch_counts = unmatched.groupBy("leader").agg(
        _required_tile_count(texts_per_tile).alias("parties")
    )
    probe_side = (
        skew_join(unmatched, batch_counts, "leader", "inner")
        .withColumn("party", F.pmod(F.xxhash64("digest"), F.col("parties")))
        .withColumn("tile", _explode_range("tiles"))
    )
    build_side = skew_join(members, batch_counts, "leader", "inner")
    build_side = build_side.withColumn("party", _explode_range("parties")).withColumn(
        "probes", F.lit(False)
    )
    return probe_side.withColumn("probes", F.lit(True)).unionByName(build_side)


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _required_tile_count(texts_per_tile: int) -> Column:
    return F.ceil(
        F.greatest(F.count("*") / texts_per_tile, F.sum("size") / _TILE_SHINGLES)
    )


def _min_overlap_fraction(threshold: float) -> float:
    """Convert a Jaccard threshold t to the minimum overlap: t / (1 + t) of both totals combined."""
    return threshold / (1 + threshold) - _TOLERANCE


def _cluster_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare probe rows with all rows, and assign one `root` to each connected component.

    Input rows with the same root are already known to be connected. The leader is preferred as root.
    """
    shingles = Ragged.from_arrow(tile["shingles"], np.uint64)
    shingle_ids, unique_shingles = pd.factorize(shingles.values)
    leader = tile["leader"][0].as_py()
    initial_roots = tile["root"].to_pylist()
    digest_to_id = {
        digest: i
        for i, digest in enumerate(dict.fromkeys([leader, *sorted(initial_roots)]))
    }
    roots = np.array([digest_to_id[digest] for digest in initial_roots])
    probe_vector = np.zeros(len(unique_shingles), np.float32)
    for measure in _SIMILARITY_MEASURES:
        values = Ragged.from_arrow(tile[measure], np.float32).values
        totals = tile[f"total_{measure}"].to_numpy()
        shared_totals = tile[f"shared_{measure}"].to_numpy()
        for row in np.flatnonzero(tile["probes"].to_numpy()):
            min_overlap = _min_overlap_fraction(threshold) * (totals + totals[row])
            can_match = (roots != roots[row]) & (
                np.minimum(shared_totals, shared_totals[row]) >= min_overlap
            )
            if can_match.any():
                row_slice = slice(*shingles.offsets[row : row + 2])
                probe_vector[shingle_ids[row_slice]] = values[row_slice]
                intersection = np.minimum(probe_vector[shingle_ids], values)
                probe_vector[shingle_ids[row_slice]] = 0
                overlap = np.add.reduceat(
                    intersection, shingles.offsets[:-1], dtype=np.float64
                )
                roots_to_merge = np.append(roots[overlap >= min_overlap], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return tile.select(["leader", "digest"]).append_column(
        "root", pa.array(list(digest_to_id)).take(roots)
    )
