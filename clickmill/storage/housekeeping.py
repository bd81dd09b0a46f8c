"""Find obsolete output from previous runs. Jobs never delete another run's output automatically."""

from pyspark.sql import SparkSession

from clickmill.storage.upserts import list_superseded_folders
from clickmill.storage.versions import get_history_path, list_expired_version_paths


def list_obsolete(
    spark: SparkSession, target: str, spare_versions: int = 1
) -> list[str]:
    """List the directories under ``target`` that new readers do not need and can be deleted.

    These are old versions, excluding the ``spare_versions`` retained for rollback, and upsert
    table directories that have been compacted into newer ones.
    """
    if spare_versions < 0:
        raise ValueError("spare_versions must not be negative")
    return [
        *list_expired_version_paths(spark, target, spare_versions),
        *list_expired_version_paths(spark, get_history_path(target), spare_versions),
        *list_superseded_folders(spark, target),
    ]
