"""Wrappers for Spark JVM APIs that PySpark does not expose.

All Py4J access is confined to this module, so review it when upgrading Spark.
"""

from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession


class Split(NamedTuple):
    """A tree split. Rows go left if feature ``slot`` is at most ``threshold``; None is a leaf."""

    slot: int
    threshold: float
    left: "Split | None"
    right: "Split | None"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location the session can read."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def get_parquet_file_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a Parquet file's size in bytes and its row group count."""
    hadoop = spark._jvm.org.apache.parquet.hadoop
    _, jvm_path = hadoop_path(spark, path)
    input_file = hadoop.util.HadoopInputFile.fromPath(
        jvm_path, spark._jsc.hadoopConfiguration()
    )
    with closing(hadoop.ParquetFileReader.open(input_file)) as reader:
        return input_file.getLength(), reader.getRowGroups().size()


def get_observed_metrics(df: DataFrame, name: str) -> list[float]:
    """Return the metrics collected by ``observe(name, ...)`` during execution, with nulls as 0.

    PySpark's ``Observation`` is equivalent, but in Spark 4.1 it makes the session unserializable,
    which breaks MLlib models fitted in that session.
    """
    metrics = df._jdf.queryExecution().observedMetrics().apply(name)
    return [metrics.get(i) or 0 for i in range(metrics.size())]


def drop_training_summary(spark: SparkSession, model: LogisticRegressionModel) -> None:
    """Drop the training summary so that the session is not serialized into every scoring task."""
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())


def tree_splits(tree: DecisionTreeRegressionModel) -> Split | None:
    """Extract the splits of a tree with continuous features, starting at the root."""

    def convert_node(node: JavaObject) -> Split | None:
        if node.numDescendants() == 0:
            return None
        split = node.split()
        children = (node.leftChild(), node.rightChild())
        return Split(
            split.featureIndex(), split.threshold(), *map(convert_node, children)
        )

    return convert_node(tree._java_obj.rootNode())
