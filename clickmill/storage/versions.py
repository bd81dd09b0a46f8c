"""Replace a job's output by publishing a new version.

Each run writes all its tables to ``<target>/v000001``, ``<target>/v000002`` and so on, and readers
use the highest version. Related tables are therefore updated atomically, a failed run changes
nothing, and a mistyped target never overwrites data. For consumers that need a fixed path, a table
can also be published to ``<target>/current``.
"""

import re
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from clickmill.session import run_concurrently
from clickmill.storage.folders import OwnFolder, exists, new_folder, list_visible_names

_VERSION_PATTERN = re.compile(r"v\d{6,}")

_Loaded = TypeVar("_Loaded")


def _list_version_numbers(spark: SparkSession, target: str) -> list[int]:
    names = filter(_VERSION_PATTERN.fullmatch, list_visible_names(spark, target))
    return sorted(int(name[1:]) for name in names)


def _get_latest_version_number(spark: SparkSession, target: str) -> int:
    return max(_list_version_numbers(spark, target), default=0)


def _get_version_path(target: str, version: int) -> str:
    return f"{target}/v{version:06d}"


def get_current_version_path(spark: SparkSession, target: str) -> str:
    """Return the path of the latest version, or ``target`` itself if it has no versions."""
    version = _get_latest_version_number(spark, target)
    return _get_version_path(target, version) if version else target


def make_latest_version_loader(
    spark: SparkSession, target: str, load: Callable[[SparkSession, str], _Loaded]
) -> Callable[[], _Loaded]:
    """Return a function that loads the latest version of ``target``, cached until it changes.

    The current version is loaded eagerly so that an invalid path fails fast.
    """
    cached_load = lru_cache(maxsize=1)(partial(load, spark))

    def load_latest() -> _Loaded:
        return cached_load(get_current_version_path(spark, target))

    load_latest()
    return load_latest


def get_next_version_path(spark: SparkSession, target: str) -> str:
    """Return the path for the next version of ``target``."""
    return _get_version_path(target, _get_latest_version_number(spark, target) + 1)


def list_expired_version_paths(
    spark: SparkSession, target: str, num_backups: int
) -> list[str]:
    """List the paths of all versions except the current one and the ``num_backups`` before it."""
    return [
        _get_version_path(target, version)
        for version in _list_version_numbers(spark, target)[: -1 - num_backups]
    ]


def write_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame],
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Atomically create ``output_dir`` with all the tables, then read them back."""

    def write_table(parent: str, name: str) -> None:
        tables[name].write.save(f"{parent}/{name}.{file_format}", file_format)

    with new_folder(spark, output_dir) as staging:
        run_concurrently(
            spark, *(partial(write_table, staging.path, name) for name in tables)
        )
    return {
        name: spark.read.load(
            f"{output_dir}/{name}.{file_format}", file_format, df.schema
        )
        for name, df in tables.items()
    }


def publish_tables(
    spark: SparkSession,
    target: str,
    tables: Mapping[str, DataFrame],
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Publish the tables as a new version of ``target``, then read them back."""
    return write_tables(
        spark, get_next_version_path(spark, target), tables, file_format
    )


def read_published_table(
    spark: SparkSession, target: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the named table from the current version of ``target``."""
    return spark.read.load(
        f"{get_current_version_path(spark, target)}/{name}.{file_format}", file_format
    )


def get_history_path(target: str) -> str:
    """Return the directory that stores previous versions of ``<target>/current``."""
    return f"{target}/earlier"


def publish_at_fixed_path(
    df: DataFrame, target: str, file_format: str = "parquet"
) -> DataFrame:
    """Replace ``<target>/current`` with the DataFrame, then read it back.

    The new table is fully written before the existing one is archived under ``get_history_path``.
    The path is briefly missing between the two renames, but never mixes old and new data.
    """
    spark, path = df.sparkSession, f"{target}/current"
    staging = OwnFolder(spark, target)
    try:
        df.write.save(staging.path, file_format)
    except Exception:
        staging.remove()
        raise
    if exists(spark, path):
        staging.succeed(path, get_next_version_path(spark, get_history_path(target)))
    else:
        staging.publish(path)
    return spark.read.load(path, file_format, df.schema)


def export_current(
    spark: SparkSession, target: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Copy a table from the latest version to ``<target>/current`` for version-unaware readers."""
    df = read_published_table(spark, target, name, file_format)
    return publish_at_fixed_path(df, target, file_format)
