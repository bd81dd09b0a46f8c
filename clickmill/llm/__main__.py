"""Entry point for ``python -m clickmill.llm`` and ``spark-submit``."""

from clickmill.cli import main
from clickmill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
