"""Large intermediate tables that are deleted as soon as a job no longer needs them."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from clickmill.session import session_settings
from clickmill.storage.folders import OwnFolder
from clickmill.storage.workspace import get_shared_folder

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


class ScratchTables(AbstractContextManager):
    """Context manager for compressed Parquet tables in shared storage that are deleted on exit.

    Like checkpoints, they truncate lineage and survive executor loss. However, checkpoints and
    their upstream shuffle files stay on disk until garbage collection, so a multi-step job would
    retain the data of every step at once. Nothing used after the block may depend on these tables.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[OwnFolder] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet, clean up its shuffle files and read it back."""
        folder = OwnFolder(self._spark, get_shared_folder(self._spark))
        self._folders.append(folder)
        path = f"{folder.path}/rows"
        with session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            self._folders.pop().remove()
