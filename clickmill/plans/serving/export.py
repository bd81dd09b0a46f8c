"""Export a recommender in the MLlib ``ALSModel`` format."""

import json
import time
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.models.recommender import Recommender
from clickmill.operators.ordering import number_rows
from clickmill.session import run_concurrently
from clickmill.sources.tables import create_local_dataframe, table_path
from clickmill.storage.folders import new_folder
from clickmill.storage.versions import get_next_version_path


def export_to_mllib(spark: SparkSession, model_folder: str, target: str) -> str:
    """Publish a saved recommender as an MLlib model with id mappings and return the output folder.

    The folder contains ``model``, ``users.parquet`` (userCode, userId) and ``items.parquet``
    (itemCode, itemId). MLlib does not support 64-bit ids or invalid vectors, so users and items
    that have a code and a valid vector are reindexed from 0, ordered by their saved ids.
    """
    recommender = Recommender.load(spark, model_folder)
    with new_folder(spark, get_next_version_path(spark, target)) as version:
        run_concurrently(
            spark,
            partial(
                _write_factors_and_codes,
                recommender.known_users(),
                "user",
                version.path,
            ),
            partial(
                _write_factors_and_codes,
                recommender.known_items(),
                "item",
                version.path,
            ),
            partial(_write_metadata, spark, recommender.rank, version.path),
        )
    return version.path


def _write_factors_and_codes(known: DataFrame, kind: str, folder: str) -> None:
    reindexed = number_rows(known, [f"{kind}_id"], "id").frame
    id_col = col("id").cast("int")
    code_col = col(f"{kind}_code")
    reindexed.select(id_col, "features").write.parquet(f"{folder}/model/{kind}Factors")
    id_mapping = reindexed.select(
        code_col.alias(f"{kind}Code"), id_col.alias(f"{kind}Id")
    )
    id_mapping.write.parquet(table_path(folder, f"{kind}s"))


def _write_metadata(spark: SparkSession, rank: int, folder: str) -> None:
    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"als_{uuid.uuid4().hex[:12]}",
        "paramMap": {
            "userCol": "userId",
            "itemCol": "itemId",
            "coldStartStrategy": "drop",
        },
        "defaultParamMap": {},
        "rank": rank,
    }
    metadata_df = create_local_dataframe(
        spark, [(json.dumps(metadata),)], "value string"
    )
    metadata_df.write.text(f"{folder}/model/metadata")
