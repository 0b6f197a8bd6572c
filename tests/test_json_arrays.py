"""Test reading JSON array files with different input split sizes. The malformed files are synthetic."""

import json
import random

import pytest

from scoutline.sources.json_arrays import read_array_elements
from tests.support.folders import write_file
from tests.support.sessions import CLUSTER_LIKE_CONFIG, session_with_config


def test_split_reads_preserve_elements_and_order(spark, tmp_path):
    rng = random.Random(1)

    def random_text():
        return "".join(
            rng.choices(
                ["}", "{", '"', "\\", "},{", "]", "[", ",", "é", "\n", "a"],
                k=rng.randrange(6),
            )
        )

    def random_record(n):
        return rng.choice(
            [
                {},
                None,
                n,
                random_text(),
                [[], n, random_text()],
                {
                    random_text(): random_text(),
                    "slots": {random_text(): [{}, random_text()]},
                },
            ]
        )

    records = [
        *map(random_record, range(800)),
        {"long": [random_text() for _ in range(900)]},
        ",".join(map(str, range(1500))),
    ]
    files = {
        "plain.json": json.dumps(records, ensure_ascii=False),
        "indented.json.gz": json.dumps(records, indent=1),
    }
    paths = [
        str(write_file(tmp_path, name, content))
        for name, content in {**files, "none.json": " [ ]\n"}.items()
    ]
    small_split_config = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for session in (
        spark,
        session_with_config(spark, CLUSTER_LIKE_CONFIG | small_split_config),
    ):
        rows = read_array_elements(session, paths).collect()
        actual = {
            (path.rpartition("/")[2], pos): json.loads(element)
            for path, pos, element in rows
        }
        assert len(rows) == len(actual)
        assert actual == {
            (name, pos): record for name in files for pos, record in enumerate(records)
        }


INVALID_ARRAYS = [
    "",
    '[{"a":1},{"a":2}',
    '[{"a":1},{"a":"}]',
    '{"a":1}',
    '[{"a":1}]{"a":2}',
    "[1],[2]",
    "[1] junk",
    "7",
]


@pytest.mark.parametrize("text", INVALID_ARRAYS)
def test_rejects_invalid_json_array(spark, tmp_path, text):
    session = session_with_config(
        spark, {"spark.sql.files.maxPartitionBytes": "6" if len(text) % 2 else "128m"}
    )
    with pytest.raises(ValueError, match="Not a JSON array.*broken.json"):
        read_array_elements(session, [str(write_file(tmp_path, "broken.json", text))])
