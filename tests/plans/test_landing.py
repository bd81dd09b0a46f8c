import pytest

from clickmill.plans.goods import queries as goods
from clickmill.plans.landing import land_documents, land_lines
from clickmill.session import BROADCAST_BYTES_KEY, session_settings
from tests.support import assert_rows, write_text

FILES = {
    "b.txt": ["x", "", "x"],
    "a.txt": [str(number % 7) for number in range(3000)],
    "c.txt": [],
}
READ_CONFIGS = {
    "whole_files": {},
    "files_in_pieces": {
        "spark.sql.files.maxPartitionBytes": 500,
        BROADCAST_BYTES_KEY: 0,
    },
}


@pytest.mark.parametrize("settings", READ_CONFIGS)
def test_line_ids_follow_file_order_regardless_of_partitioning(
    spark, tmp_path, settings
):
    for name, lines in FILES.items():
        source = write_text(tmp_path / "in", name, lines)
    with session_settings(spark, READ_CONFIGS[settings]):
        output_path = land_lines(spark, source, str(tmp_path), "log_lines")
    ordered_lines = [
        (name, *line) for name in sorted(FILES) for line in enumerate(FILES[name], 1)
    ]
    expected = [(line_id, *line) for line_id, line in enumerate(ordered_lines, 1)]
    assert_rows(spark.read.parquet(output_path).drop("arrived_at"), expected)
    with pytest.raises(FileExistsError):
        land_lines(spark, source, str(tmp_path), "log_lines")


def test_landed_documents_can_be_queried(spark, tmp_path):
    # The events are synthetic test data.
    click = '{"loginUserId":"u","eventName":"click_goodsDetails","eventVariable":{"commodity_no":"i"}}'
    source = write_text(
        tmp_path / "in", "dump.json", [click, click, '{"eventName":"open"}', "{"]
    )
    land_documents(spark, source, str(tmp_path))
    assert_rows(goods.click_ratings(spark, str(tmp_path)), [(0, 0, 2)])
