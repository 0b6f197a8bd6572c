"""Test spending and ability usage stats on a log small enough to verify by hand."""

import pytest

from scoutline.jobs.economy_load import load_economy, rejected_events_table
from tests.support.compare import assert_rows
from tests.support.folders import make_dataframe
from tests.support.games import (
    PLAYER,
    ability_use,
    configuration,
    feed_rows,
    hit,
    mapping,
    purchase,
    two_round_game,
)

VALID_PRICES = [100, "0250", -50, 2**31 - 1]
INVALID_PRICES = [None, 1.0, "-5", " 5", "", "٧", 2**31, str(2**31), [5], True]
# The round 3 roster omits player 10 and lists player 6 on both teams.
EVENTS = [
    purchase(1, 1, 12, 7),
    purchase(2, 1, "1", 7),
    ability_use(3, "1", 1, "Q"),
    ability_use(4, 3, 10, "Q"),
    purchase(5, 9, 1, 7),
    purchase(5, 1, 1, 7),
    *two_round_game(),
    configuration(3, 17, {17: [1, 2, 3, 4, 5, 6], 18: [6, 7, 8, 9]}),
    *(
        purchase(seq_num, 1, 1, cost)
        for seq_num, cost in enumerate(VALID_PRICES + INVALID_PRICES, 10)
    ),
    purchase(10, 2, 1, 999),
    *(
        ability_use(seq_num, 3, 1, ability)
        for seq_num, ability in enumerate(["𝔸", "ｚ", "𝔸", "ｚ", "Q", 7, 7, 7], 10)
    ),
    purchase(30, 3, 6, 40),
    ability_use(30, 2, 11, None),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("economy")
    mapping_row = mapping()
    mapping_row["participant_mapping"]["11"] = str(PLAYER + 6)
    events_df = make_dataframe(
        spark,
        "game_events",
        feed_rows(EVENTS) + feed_rows([*EVENTS, hit(1, None, 6)], game=2),
    )
    mappings_df = make_dataframe(spark, "game_mappings", [mapping_row, mapping(2)])
    return output_dir, load_economy(
        events_df, mappings_df, f"{output_dir}/economy", f"{output_dir}/reports"
    )


def test_sums_integer_and_string_costs_and_deduplicates_events(loaded):
    expected = [
        (PLAYER + 1, "A", 2, 14, 2**31 + 299, 10, 8, "ｚ"),
        (PLAYER + 1, "D", 1, 0, 0, 0, 0, None),
        (PLAYER + 6, "A", 2, 1, 40, 0, 1, None),
        (PLAYER + 6, "D", 1, 0, 0, 0, 0, None),
    ]
    output_dir, economy_df = loaded
    filtered_df = economy_df.filter(economy_df.player_id.isin(PLAYER + 1, PLAYER + 6))
    assert_rows(filtered_df, [("north", 2024, "srv:1", *row) for row in expected])
    assert (
        economy_df.count() == 20
        and (output_dir / "economy/league_alias=north/year=2024").is_dir()
    )


def test_unmatched_events_are_reported_as_rejected(spark, loaded):
    reasons = [("itemBought", "no_player")] * 2 + [("abilityUsed", "no_round")]
    reasons += [("abilityUsed", "no_side"), ("itemBought", "no_side")]
    rejected_df = rejected_events_table(spark, f"{loaded[0]}/reports").read()
    assert_rows(
        rejected_df,
        [("north", 2024, "srv:1", pos, *reason) for pos, reason in enumerate(reasons)],
    )
