"""Extract decision rules from the income model, mapping slots back to fields and categories."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_concat,
    quote,
    sort_array,
    struct,
    try_element_at,
    when,
)

from clickmill.models.boosting import read_tree_nodes
from clickmill.plans.census.classifiers import IncomeModel, load_income_model
from clickmill.plans.census.cleaning import NUMERIC_FIELDS
from clickmill.sources.tables import create_local_dataframe
from clickmill.storage.workspace import checkpoint

NODES_SCHEMA = (
    "tree_no int, node_no int, rule string, row_count bigint, field string, category string, "
    "threshold double, gain double, field_importance double, log_odds double"
)


def explain_income_model(spark: SparkSession, model_folder: str) -> DataFrame:
    """List every node of a saved income model with the decision rule that leads to it.

    Split nodes report their ``field``, the ``category`` or ``threshold`` they test, and the field's
    normalized ``field_importance``. Leaf nodes report their ``log_odds`` contribution.
    """
    model = load_income_model(spark, model_folder)
    nodes = read_tree_nodes(spark, model.trees_path)
    nodes = checkpoint(nodes.join(_describe_slots(spark, model, nodes), "slot", "left"))
    return nodes.join(
        _build_decision_rules(nodes), ["tree_no", "node_no"], "left"
    ).select(
        "tree_no",
        "node_no",
        coalesce("rule", lit("true")).alias("rule"),
        "row_count",
        "field",
        "category",
        when(isnull("category"), col("threshold")).alias("threshold"),
        "gain",
        "field_importance",
        when(isnull("slot"), _leaf_log_odds(model)).alias("log_odds"),
    )


def _leaf_log_odds(model: IncomeModel) -> Column:
    """Return a leaf's log-odds contribution, dividing a stacked model's intercept among trees."""
    if model.leaf_model is None:
        return 2 * lit(model.trees.treeWeights)[col("tree_no")] * col("vote")
    weights = model.leaf_model.coefficients.toArray().reshape(
        model.trees.getNumTrees, -1
    )
    # Leaves are numbered from left to right, which matches their node_no order.
    leaf_no = count_if(isnull("slot")).over(
        Window.partitionBy("tree_no").orderBy("node_no")
    )
    weight = lit(weights.tolist())[col("tree_no")][leaf_no - 1]
    return weight + model.leaf_model.intercept / len(weights)


def _describe_slots(
    spark: SparkSession, model: IncomeModel, nodes: DataFrame
) -> DataFrame:
    """Return ``field``, ``category`` and ``field_importance`` for each slot used in a split."""
    numeric = create_local_dataframe(
        spark, list(enumerate(NUMERIC_FIELDS)), "slot bigint, field string"
    )
    slot_names = model.encoder.dictionary.frame.unionByName(
        numeric, allowMissingColumns=True
    )
    importance_vector = model.trees.featureImportances
    importances = create_local_dataframe(
        spark,
        list(
            zip(importance_vector.indices.tolist(), importance_vector.values.tolist())
        ),
        "slot bigint, importance double",
    )
    used_slots = slot_names.join(nodes, "slot", "left_semi").join(
        importances, "slot", "left"
    )
    field_totals = used_slots.groupBy("field").agg(
        F.sum("importance").alias("field_importance")
    )
    return used_slots.join(field_totals, "field")


def _build_decision_rules(nodes: DataFrame) -> DataFrame:
    """Build each non-root node's rule by joining the conditions from the root down with AND."""

    def make_edge(child_col: str, numeric_op: str, categorical_op: str) -> Column:
        condition = when(
            isnull("category"), concat_ws(numeric_op, "field", "threshold")
        ).otherwise(concat_ws(categorical_op, "field", quote("category")))
        return struct(col(child_col).alias("child"), condition.alias("condition"))

    branches = array(
        make_edge("left_node", " <= ", " != "), make_edge("right_node", " > ", " = ")
    )
    edges = nodes.where(isnotnull("slot")).select(
        "tree_no", "node_no", inline(branches)
    )
    # Nodes are numbered from the top down, so a parent's rule is built before its children's.
    rules = aggregate(
        sort_array(collect_list(struct("child", "node_no", "condition"))),
        create_map().cast("map<int, string>"),
        lambda acc, edge: map_concat(
            acc,
            create_map(
                edge["child"],
                concat_ws(
                    " AND ", try_element_at(acc, edge["node_no"]), edge["condition"]
                ),
            ),
        ),
    )
    rules_by_tree = edges.groupBy("tree_no").agg(rules.alias("rules"))
    return rules_by_tree.select("tree_no", explode("rules").alias("node_no", "rule"))
