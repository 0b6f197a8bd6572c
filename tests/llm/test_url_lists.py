import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from scoutline.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_rows
from tests.support.plans import assert_scalable, get_executed_plan

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ENTRY_SCHEMA = pa.schema(
    {
        "list_name": pa.string(),
        "pattern": pa.string(),
        "action": pa.string(),
        "dated_at": TIMESTAMP_TYPE,
        "expires_at": TIMESTAMP_TYPE,
    }
)
CAPTURE_SCHEMA = pa.schema(
    {"n": pa.int64(), "url": pa.string(), "fetched_at": TIMESTAMP_TYPE}
)


def day(number):
    return (
        None
        if number is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=number)
    )


def make_entries(spark, rows):
    """Build a DataFrame of URL list entries from (list name, pattern, action, day[, expiry day]) tuples."""
    records = [
        dict(zip(ENTRY_SCHEMA.names, (*row[:3], *map(day, row[3:])))) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, ENTRY_SCHEMA))


def make_captures(spark, rows):
    records = [
        {"n": n, "url": url, "fetched_at": day(fetch_day)}
        for n, (url, fetch_day, *_) in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, CAPTURE_SCHEMA))


def test_entry_is_valid_until_expired_or_superseded(cluster):
    rows = [
        *[("ads", "A.test", "block", 1)] * 2,
        ("ads", "https://a.test/", "remove", 3),
        ("ads", "a.test", "remove", 5),
        ("ads", "a.test", "block", 5, 6),
        ("ads", "a.test", "allow", 8),
        (None, "a.test/x//y/", "block", 2, 1),
        (None, "a.test/x//y/", "block", 4),
        *[
            ("ads", None, "block", 2),
            ("ads", "/x", "block", 2),
            ("ads", "a.test", "ban", 2),
        ],
        *[("ads", "a.test", None, 2), ("ads", "a.test", "block", None)],
    ]
    day_exprs = [
        f"unix_seconds({name}) DIV 86400" for name in ("valid_from", "valid_to")
    ]
    intervals_df = build_validity_intervals(make_entries(cluster, rows)).selectExpr(
        "list_name", "pattern", "action", *day_exprs
    )
    expected = [
        ("ads", "a.test", *rest)
        for rest in [("block", 1, 3), ("block", 5, 6), ("allow", 8, None)]
    ]
    assert_rows(intervals_df, [*expected, ("", "a.test/x/y", "block", 4, None)])


def test_applies_most_specific_active_entry_without_python_udfs(spark, written_plans):
    entries = [
        ("sites", "bad.test", "block", 10, 20),
        ("appeals", "bad.test", "allow", 15),
        ("appeals", "bad.test/help desk", "allow", 0),
        ("sites", "shop.bad.test", "block", 0),
        ("sites", "[::1]", "block", 0),
    ]
    cases = [
        ("http://bad.test", 9.999, None),
        ("http://bad.test", 10, "bad.test"),
        (" HTTPS://me:pw@WWW.Bad.Test.:8080/a?b#c", 19.999, "bad.test"),
        ("bad.test/help%20desk/faq", 12, "bad.test/help desk"),
        ("//bad.test/help%20desks/100%", 12, "bad.test"),
        ("http://shop.bad.test/help%20desk", 12, "shop.bad.test"),
        ("http://[::1]:80/", 12, "[::1]"),
        ("http://" + "a." * 3000 + "bad.test" + "/b" * 3000, 12, "bad.test"),
        *[
            (url, 12, None)
            for url in [
                "http://notbad.test",
                "http://bad.test.org",
                "http://ok.test/?@bad.test",
            ]
        ],
        *[("", 12, None), (None, 12, None)],
        ("http://bad.test", None, None),
    ]
    captures_df = with_clashing_columns(
        make_captures(spark, cases), "blocked", "pattern", "fetch"
    )
    with written_plans() as plans:
        result_df = apply_url_lists(
            captures_df.union(captures_df),
            with_clashing_columns(make_entries(spark, entries), "start"),
        )
    allowed_patterns = None, "bad.test/help desk"
    expected = [
        (n, pattern not in allowed_patterns, pattern, "mine")
        for n, (*_, pattern) in enumerate(cases)
    ]
    assert_rows(result_df.select("n", "blocked", "pattern", "fetch"), expected * 2)
    assert_scalable(*plans, get_executed_plan(result_df))
    assert not any(
        keyword in plan
        for plan in [*plans, get_executed_plan(result_df)]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_as_of_join_matches_per_capture_replay(cluster):
    rng = random.Random(1)

    def random_day_offset():
        return rng.randint(-40, 40) * rng.choice([1 / 86_400, 1 / 24, 1, 400])

    patterns = ["b.test", "b.test", "b.test", "b.test/x", "a.b.test", "a.b.test/x/y"]
    changes = {
        (rng.choice("pq"), rng.choice(patterns), day(offset)): offset
        for offset in (random_day_offset() for _ in range(400))
    }
    entries = [
        (*key[:2], rng.choice(ACTIONS), offset, rng.choice([None, random_day_offset()]))
        for key, offset in changes.items()
    ]
    urls = [
        host + path
        for host in ("b.test", "a.b.test", "c.test")
        for path in ("", "/x", "/x/y/z")
    ]
    cases = [(rng.choice(urls), random_day_offset()) for _ in range(600)]

    def replay_entries(url, fetch_day):
        state = {
            entry[:2]: entry
            for entry in sorted(entries, key=lambda entry: entry[3])
            if day(entry[3]) <= day(fetch_day)
        }
        matches = [
            (-pattern.count("."), -pattern.count("/"), action != "block", name, pattern)
            for name, pattern, action, _, expiry in state.values()
            if action != "remove"
            and (expiry is None or day(fetch_day) < day(expiry))
            and pattern in url
        ]
        *_, allowed, name, pattern = min(matches, default=(True, None, None))
        return not allowed, name, pattern

    result_df = apply_url_lists(
        make_captures(cluster, cases), make_entries(cluster, entries)
    )
    expected = [(n, *replay_entries(*case)) for n, case in enumerate(cases)]
    assert_rows(result_df.select("n", "blocked", "list_name", "pattern"), expected)


def test_empty_entries_block_nothing_and_empty_captures_return_no_rows(spark):
    empty_entries_df = make_entries(spark, []).drop("expires_at")
    assert_rows(
        apply_url_lists(make_captures(spark, [("a.test", 1)]), empty_entries_df).select(
            "blocked", "action"
        ),
        [(False, None)],
    )
    assert apply_url_lists(
        make_captures(spark, []), make_entries(spark, [("ads", "a.test", "block", 0)])
    ).isEmpty()
