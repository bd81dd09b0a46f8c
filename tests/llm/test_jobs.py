import pytest

from clickmill.cli import main
from clickmill.llm.jobs import JOBS
from clickmill.llm.vocabularies import resolve_vocabulary_path
from clickmill.sources.tables import create_local_dataframe
from clickmill.storage.versions import read_published_table
from tests.llm.support import documents
from tests.llm.test_token_counts import EDIT_LOG_SCHEMA, BPE_RANKS_FILE
from tests.support import assert_rows


@pytest.mark.parametrize("job", JOBS)
def test_help_includes_job_docstring_summary(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"], JOBS)
    assert JOBS[job].__doc__.partition("\n")[0] in capsys.readouterr().out


def test_successive_edit_logs_update_published_token_counts(spark, tmp_path):
    source, edit_log, target = (
        str(tmp_path / name) for name in ("source", "log", "target")
    )
    documents(spark, ["good"]).write.parquet(source)
    create_local_dataframe(
        spark, [(0, 1, 0, 0, "very ")], EDIT_LOG_SCHEMA
    ).write.parquet(edit_log)
    main(
        ["count-tokens", source, resolve_vocabulary_path(BPE_RANKS_FILE), target], JOBS
    )
    for _ in range(2):
        main(
            [
                "edit-documents",
                edit_log,
                resolve_vocabulary_path(BPE_RANKS_FILE),
                target,
            ],
            JOBS,
        )
    published_df = read_published_table(spark, target, "documents")
    assert_rows(published_df.select("text", "n_tokens"), [("very very good", 3)])
