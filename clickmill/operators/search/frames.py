"""DataFrame helpers for converting between the caller's schema and the internal search schema."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.types import StructType

from clickmill.operators.ranking import top_n_per_group
from clickmill.operators.sizing import Sized

# Scoring this many pairs takes about as long as starting a task.
_PAIRS_PER_TASK = 20_000_000


def _non_feature_columns(vectors: Sized) -> list[str]:
    return [name for name in vectors.frame.columns if name != "features"]


def get_id_column(vectors: Sized) -> str:
    """Return the name of the first column other than ``features``."""
    return _non_feature_columns(vectors)[0]


def prepare_queries(vectors: Sized) -> Sized:
    """Select the id as bigint ``query``, the passthrough columns as ``asker``, and ``features``."""
    query_id = col(get_id_column(vectors)).cast("bigint").alias("query")
    passthrough = struct(_non_feature_columns(vectors)).alias("asker")
    return replace(
        vectors, frame=vectors.frame.select(query_id, passthrough, "features")
    )


def prepare_candidates(vectors: Sized) -> Sized:
    """Select the id as bigint ``candidate``, and ``features``."""
    candidate_id = col(get_id_column(vectors)).cast("bigint").alias("candidate")
    return replace(vectors, frame=vectors.frame.select(candidate_id, "features"))


def hits_schema(queries_df: DataFrame) -> StructType:
    """Return the schema of the hits that scoring tasks emit for these queries."""
    query_schema = StructType([queries_df.schema["query"], queries_df.schema["asker"]])
    return (
        query_schema.add("rank", "integer")
        .add("candidate", "long")
        .add("score", "double")
    )


def restore_input_columns(hits_df: DataFrame, candidates: Sized) -> DataFrame:
    """Restore the caller's column names and types on the hits."""
    id_field = candidates.frame.schema[get_id_column(candidates)]
    candidate_id = col("candidate").cast(id_field.dataType).alias(id_field.name)
    return hits_df.select("asker.*", "rank", candidate_id, "score")


def repartition_for_scoring(
    vectors: Sized, other_vectors: Sized, min_rows: int = 1
) -> DataFrame:
    """Split ``vectors`` into enough partitions to score each against all of ``other_vectors``."""
    return vectors.spread(max(min_rows, _PAIRS_PER_TASK // max(1, other_vectors.rows)))


def merge_top_hits(hits_df: DataFrame, limit: int) -> DataFrame:
    """Merge the per-task results into one top-k list per query."""
    return top_n_per_group(hits_df, ["query"], [desc("score"), "candidate"], limit)
