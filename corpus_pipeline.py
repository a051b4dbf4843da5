"""Build packed training sequences from raw documents: toxicity and quality filtering, deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are
checkpointed as Parquet in the shared directory, so losing an executor only reruns tasks of the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.quality_rules import drop_low_quality
from starmart.llm.queries import split_with_checksums, read_table, train_toxicity_model
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.toxicity import drop_toxic
from starmart.session import build_session
from starmart.sources.scratch import create_scratch_dir, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar, which is tuned on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted vote of the quality rules."""
    return drop_low_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash on 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2048-token sequence."""
    packed = pack_pieces(split_with_checksums(docs))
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
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, releasing each stage's scratch data when it finishes."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the training sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
