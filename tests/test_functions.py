from collections import Counter
from datetime import datetime
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from scoutline.functions.chance import hypergeometric_cdf, shuffled_position
from scoutline.functions.game import round_damage, team_role
from scoutline.functions.ids import parse_id, parse_slot
from scoutline.functions.people import player_is_active, player_name
from scoutline.functions.times import (
    millis_between,
    parse_utc_millis,
    parse_utc_seconds,
)
from tests.support.compare import collect_sorted_rows


def assert_column_results(spark, column_fn, data_type, cases):
    input_df = spark.range(1).select(
        F.explode(F.lit(list(cases)).cast(f"array<{data_type}>")).alias("value")
    )
    assert (
        dict(collect_sorted_rows(input_df.select("value", column_fn(F.col("value")))))
        == cases
    )


def test_id_parsing_accepts_only_plain_integers_in_range(spark):
    valid_cases = {
        "111000000000000001": 111000000000000001,
        " -07 ": -7,
        "+5": 5,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30: 0,
    }
    invalid_cases = dict.fromkeys(
        [None, "", " ", "1.0", "1e3", "7\n", "\t7", "٧", "1_0", "7L", str(2**63)]
    )
    assert_column_results(spark, parse_id, "string", valid_cases | invalid_cases)
    assert_column_results(
        spark, parse_slot, "string", {"01": 1, str(2**31): None, "coach": None}
    )


def test_damage_rounds_half_to_even(spark):
    assert_column_results(
        spark,
        round_damage,
        "double",
        {0.5: 0, 12.5: 12, 25.5: 26, -3.5: -4, 12.51: 13, 1e30: None, None: None},
    )


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(cluster):
    invalid_inputs = [
        "2023-02-29T00:00:00.000Z",
        "2024-01-31T24:00:00.000Z",
        "2024-01-31T23:59:60.000Z",
        "2024-01-31T23:59:59Z",
    ]
    valid_cases = {
        "2024-02-29T23:59:59.123Z": datetime(2024, 2, 29, 23, 59, 59, 123000)
    }
    assert_column_results(
        cluster, parse_utc_millis, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_column_results(
        cluster,
        parse_utc_seconds,
        "string",
        {"2024-01-31T00:00:01Z": datetime(2024, 1, 31, 0, 0, 1), "2024": None},
    )


def test_millis_between_rounds_down(spark):
    def millis_since_epoch(micros):
        return millis_between(F.timestamp_micros(F.lit(0)), F.timestamp_micros(micros))

    assert_column_results(
        spark,
        millis_since_epoch,
        "bigint",
        {999: 0, 1000: 1, -1: -1, -1000: -1, -1001: -2},
    )


def test_player_name_and_active_flag(spark):
    assert_column_results(
        spark,
        lambda last_name: player_name(F.lit("Ash"), last_name),
        "string",
        {"Fir": "Ash Fir", "": "Ash ", None: None},
    )
    assert_column_results(
        spark,
        player_is_active,
        "string",
        {"active": True, "Active": False, None: False},
    )


def test_team_role_defaults_to_defending(spark):
    modes_df = spark.range(1).select(
        F.explode(F.lit(["A", "D", "a", None])).alias("team_mode")
    )
    assert [role for (role,) in modes_df.select(team_role()).collect()] == [
        "attacking team",
        *["defending team"] * 3,
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_shuffled_positions_form_a_permutation(spark, size):
    positions_df = spark.range(size).select(
        shuffled_position(F.col("id"), F.lit(size), F.lit(7))
    )
    assert sorted(position for (position,) in positions_df.collect()) == list(
        range(size)
    )


def test_permutations_are_uniformly_distributed(spark):
    position_columns = [
        shuffled_position(F.lit(position), F.lit(4), F.col("id"))
        for position in range(4)
    ]
    counts = Counter(map(tuple, spark.range(24_000).select(position_columns).collect()))
    assert len(counts) == 24
    # Chi-squared test: with 23 degrees of freedom, the critical value at p = 0.001 is about 50.
    assert sum((count - 1000) ** 2 / 1000 for count in counts.values()) < 50


@pytest.mark.parametrize("draws", [4, 9, 19])
def test_hypergeometric_cdf_matches_exact_probability(spark, draws):
    cases = [(0, 4), (4, 100), (5, 0), (5, 4), (7, 30), (30, 2), (10**9, 3 * 10**9)]
    populations_df = spark.createDataFrame(cases, "marked bigint, others bigint")
    for successes, failures, probability in populations_df.select(
        "*", hypergeometric_cdf(4, "marked", "others", draws)
    ).collect():
        sample_size = min(draws, successes + failures)
        favourable_count = sum(
            comb(successes, k) * comb(failures, sample_size - k) for k in range(5)
        )
        assert probability == pytest.approx(
            float(Fraction(favourable_count, comb(successes + failures, sample_size))),
            rel=1e-12,
            abs=0,
        )
