"""Entry points `job(spark, data_dir)` that run each operator on the full tables of a data directory.

The directory contains `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.llm.decontamination import find_contamination
from exolake.llm.exact_dedup import mark_exact_duplicates
from exolake.llm.language_model import score_pseudo_likelihood, train_language_model
from exolake.llm.licenses import scan_licenses
from exolake.llm.line_dedup import remove_repeated_lines
from exolake.llm.near_dedup import find_near_duplicates
from exolake.llm.packing import pack_pieces, tokenize_into_pieces
from exolake.llm.quality import score_quality
from exolake.llm.substring_dedup import remove_repeated_passages
from exolake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from exolake.sources.tables import table_path


class HoldoutSplit(NamedTuple):
    """Holdout set for `label`: rows with crc32(doc_id) % modulus == remainder are not trained on."""

    label: str
    modulus: int
    remainder: int

    def applies(self) -> Column:
        """Return whether a row is held out; false for a null id, which has no label."""
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder).alias("held_out")

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return (doc_id, label) for the rows that are not held out."""
        labels = read(spark, data_dir, "labels").where(~self.applies())
        return labels.select("doc_id", F.col(self.label).alias("label"))


QUALITY_HOLDOUT = HoldoutSplit("quality", 5, 0)
TOXICITY_HOLDOUT = HoldoutSplit("toxic", 3, 1)


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a table from the data directory, with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, which of its exact duplicates is kept and how many there are."""
    return mark_exact_duplicates(read(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_lines(read(spark, data_dir).select("doc_id", "text"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return remove_repeated_passages(read(spark, data_dir).select("doc_id", "text"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, from a model fitted on the training labels."""
    scored = score_quality(
        read(spark, data_dir), QUALITY_HOLDOUT.training_labels(spark, data_dir)
    )
    return scored.select("doc_id", QUALITY_HOLDOUT.applies(), "score", "predicted")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents and the labels that are not held out."""
    return train_toxicity_model(
        read(spark, data_dir), TOXICITY_HOLDOUT.training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score."""
    scored = score_toxicity(read(spark, data_dir), toxicity_model(spark, data_dir))
    return scored.select("doc_id", TOXICITY_HOLDOUT.applies(), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a model trained on the same corpus."""
    docs = read(spark, data_dir).select("doc_id", "text")
    return score_pseudo_likelihood(docs, train_language_model(docs)).drop("text")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and its position in a packed sequence."""
    pieces = tokenize_into_pieces(read(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, how many words overlap benchmark passages and which items match."""
    docs = read(spark, data_dir).select("doc_id", "text")
    item_id_strings = F.col("item_ids").cast("array<string>")
    return find_contamination(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_join_sorted_distinct(item_id_strings), 256).alias("items_sha256"),
        "contaminated",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's license mentions and the notices it contains."""
    return scan_licenses(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        _join_sorted_distinct(F.col("mentions.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("labels")).alias("labels"),
        "score",
    )


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
