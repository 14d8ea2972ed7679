"""Turn raw documents into packed training sequences using the `exolake.llm` operators.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes (spark, docs, sf_dir), where the `sf_dir` directory contains the `documents`,
`labels` and `benchmark` tables. Every stage except the last preserves the columns of `docs`. All
stages accept empty input, and documents with null or empty text collapse into one single-token
document.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.llm.decontamination import drop_contaminated
from exolake.llm.line_dedup import drop_repeated_lines
from exolake.llm.near_dedup import drop_near_duplicates
from exolake.llm.packing import pack_pieces, tokenize_into_pieces
from exolake.llm.queries import read, toxicity_model
from exolake.llm.toxicity import drop_toxic
from exolake.session import build_session
from exolake.storage.scratch import materialize_large


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each repeated line and drop documents left with no content."""
    deduplicated = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position, token `ids` and CRC-32."""
    packed = pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_large(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
