"""Hyperparameter selection by held-out error."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmill.session import run_concurrently
from clickmill.sources.tables import create_local_dataframe


def run_trials(
    spark: SparkSession, trials: Sequence[Callable[[], tuple]], schema: str
) -> DataFrame:
    """Run trials concurrently. Each returns one row of ``schema`` with its error as the last field.

    Rows are numbered from 1 in ``setting_no``. The first with the lowest error is ``chosen``.
    """
    results = dict(enumerate(run_concurrently(spark, *trials), start=1))
    errors = {
        trial_no: row[-1] for trial_no, row in results.items() if row[-1] is not None
    }
    best_trial_no = min(errors, key=errors.get, default=None)
    rows = [
        (trial_no, *row, trial_no == best_trial_no) for trial_no, row in results.items()
    ]
    return create_local_dataframe(
        spark, rows, f"setting_no int, {schema}, chosen boolean"
    )
