"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the session, the previous stage's output and the data folder containing the labels
and the benchmark. Every stage except the last preserves its input columns. Null or empty texts pass
all filters but are excluded from the mix because they contain no words. Empty input produces empty
output.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR RUN_ID``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from beatbook.llm.corpus import read_benchmark, read_documents
from beatbook.llm.decontamination import drop_contaminated
from beatbook.llm.mixing import apply_mix, plan_mix
from beatbook.llm.near_duplicates import drop_near_duplicates
from beatbook.llm.queries import rotating_weight, toxicity_model
from beatbook.llm.secrets import redact_secrets
from beatbook.llm.toxicity import drop_toxic
from beatbook.session import build_session
from beatbook.sources.files import list_completed_folders
from beatbook.sources.sinks import write_parquet_subfolder
from beatbook.workspace import join_path, resolve_run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets by replacing each with a placeholder."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into training-mix blocks, cycling source weights through 1, 2 and 3."""
    return apply_mix(docs, plan_mix(docs, rotating_weight()))


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secret_scan", without_secrets),
    ("source_mix", mixed),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the pipeline, writing each stage's output, and return the training mix.

    Restarting with the same ``run_id`` skips completed stages. Each stage attempt writes to its own
    folder, so existing output is never overwritten.
    """
    run_folder = resolve_run_folder(spark, "corpus", output_dir, run_id)
    docs = read_documents(spark, sf_dir)
    for stage_number, (stage_name, stage) in enumerate(STAGES, start=1):
        stage_folder = join_path(run_folder, f"{stage_number}_{stage_name}")
        if run_id and (
            completed_attempts := list_completed_folders(spark, stage_folder)
        ):
            docs = spark.read.parquet(join_path(stage_folder, completed_attempts[0]))
        else:
            docs = spark.read.parquet(
                write_parquet_subfolder(stage(spark, docs, sf_dir), stage_folder)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    for argument in ("data_dir", "output_dir", "run_id"):
        parser.add_argument(argument)
    run(build_session("corpus pipeline"), *vars(parser.parse_args()).values())
