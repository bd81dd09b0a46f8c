"""Maximum inner product search: the top-k candidate vectors for each query vector.

Queries and candidates are tables with a leading integer id column and ``features``. A result row
has the query's non-feature columns, then ``rank``, the candidate id and ``score``; ties go to the
smaller id. Scores are computed in blocks within tasks, and only top-k hits are emitted as rows.
"""

from clickmill.operators.search.approximate import approximate_top_scores
from clickmill.operators.search.exact import top_scores

__all__ = ["approximate_top_scores", "top_scores"]
