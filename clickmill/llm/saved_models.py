"""Persist fitted models so that they can be reused on later corpus deliveries without retraining.

Saving atomically publishes a new version of ``target``. Loading reads the latest version, or a
specific one if given its directory. Models are stored as Parquet tables, so loading never executes
stored code. Model size is bounded by the model's settings, except for a language model's word
counts, which remain a DataFrame.
"""

import json
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession

from clickmill.llm.language_model import LanguageModel
from clickmill.llm.lattice import Pieces
from clickmill.llm.quality import QualityModel
from clickmill.llm.toxicity import ToxicityModel, ToxicitySettings
from clickmill.llm.url_filter import UrlModel
from clickmill.sources.tables import create_local_dataframe, table_path
from clickmill.storage.folders import exists, new_folder
from clickmill.storage.versions import (
    get_current_version_path,
    get_next_version_path,
    write_tables,
)

# Each model type is stored as a single-row table named after its key.
_SCHEMAS = {
    "toxicity": "ngrams array<bigint>, weights array<double>, intercept double, settings string",
    "quality": "weights array<double>, cohesion double",
    "url": "has_trees boolean, blocked_share double, suffixes string",
    "language": (
        "edges array<bigint>, spelt array<int>, log_probabilities array<double>, "
        "tokens bigint, distinct_tokens bigint, documents bigint"
    ),
}


def save_toxicity(spark: SparkSession, model: ToxicityModel, target: str) -> str:
    """Publish a toxicity classifier and return its version path."""
    settings = json.dumps(asdict(model.settings))
    row = model.ngrams.tolist(), model.weights.tolist(), model.intercept, settings
    return _publish_model(spark, target, "toxicity", row)


def load_toxicity(spark: SparkSession, source: str) -> ToxicityModel:
    """Load a classifier published by ``save_toxicity``."""
    ngrams, weights, intercept, settings = _read_model_row(
        spark, get_current_version_path(spark, source), "toxicity"
    )
    settings = ToxicitySettings(**json.loads(settings))
    return ToxicityModel(
        np.array(ngrams, np.int64), np.array(weights), intercept, settings
    )


def save_quality(spark: SparkSession, model: QualityModel, target: str) -> str:
    """Publish a quality classifier and return its version path."""
    return _publish_model(
        spark, target, "quality", (model.weights.tolist(), model.cohesion)
    )


def load_quality(spark: SparkSession, source: str) -> QualityModel:
    """Load a classifier published by ``save_quality``."""
    weights, cohesion = _read_model_row(
        spark, get_current_version_path(spark, source), "quality"
    )
    return QualityModel(np.array(weights), cohesion)


def save_url_model(spark: SparkSession, model: UrlModel, target: str) -> str:
    """Publish a URL model's trees and suffix statistics and return the version path."""
    row = model.trees is not None, model.blocked_share, json.dumps(model.suffixes)
    version_path = get_next_version_path(spark, target)
    with new_folder(spark, version_path) as folder:
        create_local_dataframe(spark, [row], _SCHEMAS["url"]).write.parquet(
            table_path(folder.path, "url")
        )
        if model.trees is not None:
            model.trees.save(f"{folder.path}/trees")
    return version_path


def load_url_model(spark: SparkSession, source: str) -> UrlModel:
    """Load a model published by ``save_url_model``."""
    version_path = get_current_version_path(spark, source)
    has_trees, blocked_share, suffixes_json = _read_model_row(
        spark, version_path, "url"
    )
    trees = GBTClassificationModel.load(f"{version_path}/trees") if has_trees else None
    suffix_stats = {
        suffix: tuple(values) for suffix, values in json.loads(suffixes_json).items()
    }
    return UrlModel(trees, blocked_share, suffix_stats)


def save_language_model(spark: SparkSession, model: LanguageModel, target: str) -> str:
    """Publish a language model's subword vocabulary and word counts and return the version path."""
    arrays = model.pieces.edges, model.pieces.spelt, model.pieces.log_probabilities
    totals = model.tokens, model.distinct_tokens, model.documents
    row = *(array.tolist() for array in arrays), *totals
    return _publish_model(spark, target, "language", row, counts=model.counts)


def load_language_model(spark: SparkSession, source: str) -> LanguageModel:
    """Load a model published by ``save_language_model``. No vocabulary file is required."""
    version_path = get_current_version_path(spark, source)
    edges, piece_ids, log_probabilities, *totals = _read_model_row(
        spark, version_path, "language"
    )
    pieces = Pieces(
        pd.Index(edges), np.array(piece_ids, np.int32), np.array(log_probabilities)
    )
    return LanguageModel(
        pieces, spark.read.parquet(table_path(version_path, "counts")), *totals
    )


def _publish_model(
    spark: SparkSession, target: str, model_type: str, row: tuple, **tables: DataFrame
) -> str:
    version_path = get_next_version_path(spark, target)
    write_tables(
        spark,
        version_path,
        {
            model_type: create_local_dataframe(spark, [row], _SCHEMAS[model_type]),
            **tables,
        },
    )
    return version_path


def _read_model_row(spark: SparkSession, version_path: str, model_type: str) -> Row:
    path = table_path(version_path, model_type)
    if not exists(spark, path):
        raise FileNotFoundError(f"{version_path} holds no {model_type} model")
    return spark.read.schema(_SCHEMAS[model_type]).parquet(path).first()
