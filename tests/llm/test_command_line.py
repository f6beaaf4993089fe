"""Test that each CLI command reads a Parquet table and writes its result. All rows are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodmill.llm.__main__ import main
from moodmill.llm.token_files import read_token_files
from tests.comparison import collect_rows
from tests.llm.made_up import prose

COLUMNS = {
    **dict.fromkeys(("doc_id", "page_id", "turn"), [1, 2, 3]),
    "text": [prose(60, 1), prose(60, 1), "MIT License"],
    "quality": [1, 1, 0],
    "source": ["web", "web", "code"],
    "lang": ["en"] * 3,
    "url": ["http://a.test/x", "http://a.test/y", None],
    "conv_id": [7] * 3,
    "role": ["user", "assistant", "user"],
}


@pytest.fixture
def run(spark, tmp_path):
    pq.write_table(pa.table(COLUMNS), tmp_path / "in")
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("filter ~/in ~/in ~/out", "doc_id", [1, 2]),
        ("score ~/in ~/in ~/out --metadata source", "predicted", [0, 1, 1]),
        ("exact ~/in ~/out", "doc_id", [1, 3]),
        ("near ~/in ~/out --words 2", "doc_id", [1, 3]),
        ("licenses ~/in ~/out", "labels", ["", "", "mit"]),
        (
            "urls ~/in ~/out --rule block test /y",
            "verdict",
            ["allow", "allow", "block"],
        ),
        ("mix ~/in ~/out --source code 1 --topic-column lang", "doc_id", [3]),
        ("pack ~/in ~/out", "sequence_id", [0]),
        ("chat ~/in ~/out", "conv_id", [7]),
    ],
)
@pytest.mark.filterwarnings("ignore:conflicting targets")
def test_command_writes_expected_table(spark, tmp_path, run, command, column, expected):
    run(command)
    output_rows = collect_rows(spark.read.parquet(f"{tmp_path}/out"), column)
    assert sorted(value for (value,) in output_rows) == expected


def test_tokens_command_writes_token_files(spark, tmp_path, run):
    run("tokens ~/in ~/out")
    assert read_token_files(spark, f"{tmp_path}/out").count() == 3
