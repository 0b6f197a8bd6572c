"""Compare sliced window functions with a sequential scan, using groups that span many slices."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from scoutline.operators.ordering import Ordered
from tests.support.compare import assert_rows
from tests.support.sessions import CLUSTER_LIKE_CONFIG, session_with_config

GROUP_SIZES = {"hot": 60, "one": 1, "few": 4}


@pytest.mark.parametrize("slicing", ["range", "position"])
def test_sliced_windows_match_sequential_scan(spark, slicing):
    session = session_with_config(
        spark, {**CLUSTER_LIKE_CONFIG, "spark.sql.shuffle.partitions": "24"}
    )
    rng = random.Random(1)
    rows, expected = [], []
    for group, size in GROUP_SIZES.items():
        positions = sorted(rng.sample(range(-50, 150), size))
        values = [rng.randint(-9, 9) for _ in range(size)]
        for n, (position, value, running_total) in enumerate(
            zip(positions, values, accumulate(values))
        ):
            rows.append((group, position, value))
            expected.append(
                (
                    group,
                    position,
                    n + 1,
                    running_total,
                    max(values[:n], default=None),
                    values[:n][-5:],
                )
            )
    df = session.createDataFrame(rows, "name string, position int, value int")
    if slicing == "range":
        ordered = Ordered.by_range(df, ["name"], ["position"])
    else:
        ordered = Ordered.by_position(df, ["name"], "position", bits=2)
    assert (
        ordered.sliced.groupBy("name", "slice_no")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 4
    )

    value = F.col("value")
    results = [
        ordered.with_row_number("result"),
        ordered.with_running_total("result", value),
        ordered.with_earlier_max("result", value),
        ordered.with_previous("result", value, 5),
    ]
    for n, result in enumerate(results, 2):
        assert_rows(
            result.rows.select("name", "position", "result"),
            [(*row[:2], row[n]) for row in expected],
        )
