"""From raw documents to a training mix: filter, deduplicate, decontaminate and weight them.

Each stage takes the Spark session, the previous stage's output and the data directory, which
supplies labels and the benchmark. All stages accept empty tables, nulls in any column and duplicate
rows, and pass extra columns through; see each operator's docstring for the exact behaviour.

    spark-submit corpus_pipeline.py DATA_DIR TARGET [--keep-stages]
"""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

from clickmill.llm.corpus import read_corpus_table
from clickmill.llm.decontamination import drop_contaminated
from clickmill.llm.mixing import plan_mix, take_mix, word_count
from clickmill.llm.near_duplicates import drop_near_duplicates
from clickmill.llm.queries import SOURCE_WEIGHTS
from clickmill.llm.repeated_passages import remove_repeats
from clickmill.llm.toxicity import drop_toxic, fit_toxicity
from clickmill.session import build_session
from clickmill.sources.tables import create_local_dataframe, table_path
from clickmill.storage.folders import exists, new_folder
from clickmill.storage.scratch import ScratchTables
from clickmill.storage.workspace import make_scratch_path


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null or empty text is scored like any text with no informative n-grams.
    """
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(*training_tables))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group, plus any with no words or no ID."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte passages and drop documents with no other content."""
    return remove_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null or empty text never matches."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, adding an ``epoch`` column."""
    num_words = word_count(col("text"))
    return take_mix(docs, num_words, plan_mix(docs, num_words, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the mix written to ``target``.

    Each stage is materialized as Parquet, so losing an executor recomputes at most part of one stage.
    The target must not exist and is published atomically; it defaults to a shared scratch path.
    """
    target = target or make_scratch_path(spark, "training-mix")
    *cleaning_stages, (_, last_stage) = STAGES
    with new_folder(spark, target) as staging, ScratchTables(spark) as scratch:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for _, stage in cleaning_stages:
            docs = scratch.write(stage(spark, docs, sf_dir))
        mix = last_stage(spark, docs, sf_dir)
        mix.write.parquet(staging.path)
    return spark.read.schema(mix.schema).parquet(target)


def run_with_stage_checkpoints(
    spark: SparkSession, sf_dir: str, target: str
) -> DataFrame:
    """Checkpoint each stage's output to ``<target>/<step>_<name>`` and return per-stage statistics.

    Outputs are written atomically, so a restart after an application failure resumes after the
    last completed stage. Raises ``ValueError`` if an input file has changed in the meantime.
    The report lists ``documents`` and ``text_bytes`` per step; step 0 is the input.
    """
    fingerprints = _fingerprint_inputs(spark, sf_dir)
    if not exists(spark, f"{target}/inputs"):
        _write_atomically(fingerprints, f"{target}/inputs")
    if not fingerprints.exceptAll(spark.read.parquet(f"{target}/inputs")).isEmpty():
        raise ValueError(
            f"the stages in {target} were made from other input; name a new target"
        )

    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_stats = [_compute_stage_stats(docs, 0, "input")]
    for step, (name, stage) in enumerate(STAGES, 1):
        path = f"{target}/{step}_{name}"
        if not exists(spark, path):
            _write_atomically(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
        stage_stats.append(_compute_stage_stats(docs, step, name))
    return reduce(DataFrame.union, stage_stats).orderBy("step")


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash each input table's file paths, sizes and modification times without reading any rows."""

    def fingerprint_table(name: str) -> int:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        file_hash = xxhash64("path", "length", "modificationTime")
        return reader.load(table_path(sf_dir, name)).agg(bit_xor(file_hash)).first()[0]

    rows = [
        (name, fingerprint_table(name)) for name in ("documents", "labels", "benchmark")
    ]
    return create_local_dataframe(spark, rows, "name string, fingerprint bigint")


def _write_atomically(df: DataFrame, path: str) -> None:
    with new_folder(df.sparkSession, path) as staging:
        df.write.parquet(staging.path)


def _compute_stage_stats(docs: DataFrame, step: int, stage_name: str) -> DataFrame:
    return docs.agg(
        lit(step).alias("step"),
        lit(stage_name).alias("stage"),
        count("*").alias("documents"),
        coalesce(F.sum(octet_length("text")), lit(0)).alias("text_bytes"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the mix")
    parser.add_argument(
        "--keep-stages",
        action="store_true",
        help="keep every stage below the target, and go on after those that are already there",
    )
    arguments = parser.parse_args()
    session = build_session("corpus pipeline")
    if arguments.keep_stages:
        run_with_stage_checkpoints(session, arguments.data_dir, arguments.target).show(
            truncate=False
        )
    else:
        run(session, arguments.data_dir, arguments.target)
