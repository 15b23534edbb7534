"""LLM data pipeline: toxicity filtering, deduplication, decontamination and sequence packing.

Each stage takes a session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. The first three stages only filter rows and preserve all
columns. Null and empty texts pass these filters and are packed as a single EOS token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycourse.cluster import spread
from staycourse.llm import decontamination, jobs, near_duplicates, toxicity
from staycourse.sources.outputs import OutputFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents."""
    return toxicity.drop_toxic(
        spread(docs, "doc_id"), jobs.toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% five-word shingle overlap)."""
    config = near_duplicates.SimilarityConfig(shingle_words=5, percent=80)
    return near_duplicates.drop_near_duplicates(docs, config)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item."""
    benchmark_df = jobs.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark_df, window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return jobs.packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input documents, writing each stage's output for the next to read."""
    output = OutputFolder.for_job(spark, "corpus_pipeline", output_dir)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs
