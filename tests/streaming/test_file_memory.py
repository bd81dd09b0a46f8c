import os
import time

import pytest

from clickmill.session import session_settings
from clickmill.sources.streams import MAX_FILE_AGE_KEY, read_line_stream
from clickmill.streaming.runner import DRAIN, start_stream, await_termination

SECONDS_PER_DAY = 86_400


@pytest.mark.parametrize(
    ("settings", "ages"), [({}, [0, 10, 400]), ({MAX_FILE_AGE_KEY: "30d"}, [0, 10])]
)
def test_late_file_is_ingested_unless_older_than_max_file_age(
    spark, tmp_path, settings, ages
):
    source, rows = tmp_path / "source", []
    source.mkdir()

    def write_and_ingest_files(*ages_in_days):
        for days in ages_in_days:
            (source / f"{days}.txt").write_text(f"{days}\n")
            os.utime(
                source / f"{days}.txt", (time.time() - days * SECONDS_PER_DAY,) * 2
            )
        stream = read_line_stream(spark, str(source))
        folders = str(tmp_path / "target"), str(tmp_path / "checkpoint")
        await_termination(
            start_stream(
                stream, lambda df, _: rows.extend(df.collect()), *folders, DRAIN
            )
        )

    with session_settings(spark, settings):
        write_and_ingest_files(0)
        write_and_ingest_files(10, 400)
    assert sorted(int(row.line) for row in rows) == ages
