"""Exact area under the ROC curve (AUC), computed from ranks rather than pairwise comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from clickmill.operators.ordering import with_exclusive_prefix_sum


def roc_area(
    df: DataFrame, group_col: str, label_col: str, score_col: str
) -> DataFrame:
    """Compute ROC AUC per group: the fraction of positive-negative pairs ranked correctly.

    Ties count as half, and ``roc_area`` is null if either class is absent. Rows with equal scores
    are aggregated first, and the sort is distributed even within a group.
    """
    counts_df = df.groupBy(group_col, score_col).agg(
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    )
    counts_df = with_exclusive_prefix_sum(
        counts_df, [group_col, score_col], "negatives", "below"
    )
    # The prefix sum spans all groups, so subtract each group's minimum as its starting offset.
    positives = col("positives").cast("decimal(19, 0)")
    twice_concordant_pairs = F.sum(positives * (2 * col("below") + col("negatives")))
    twice_concordant_pairs -= 2 * F.min("below") * F.sum(positives)
    twice_total_pairs = 2.0 * F.sum("positives") * F.sum("negatives")
    auc = try_divide(twice_concordant_pairs.cast("double"), twice_total_pairs)
    return counts_df.groupBy(group_col).agg(auc.alias("roc_area"))
