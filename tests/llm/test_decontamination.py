import random
import re

from scoutline.llm import queries
from scoutline.llm.decontamination import Benchmark
from scoutline.plans.definitions import build_sql_definition
from tests.llm.support import (
    ASCII_LOWER,
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    connect_duckdb,
    documents,
    make_dataframe,
    sha256,
    with_clashing_columns,
    write_tables,
)
from tests.support.compare import assert_rows, data_dir
from tests.support.plans import assert_scalable, get_executed_plan


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force_overlap(text, items, window_words):
    doc_words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        size = min(len(split_words(item)), window_words)
        windows = [
            split_words(item)[start : start + size]
            for start in range(len(split_words(item)) - size + 1)
            if size
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(doc_words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions),
    )


def test_multi_pass_report_matches_brute_force(cluster):
    rng = random.Random(1)

    def make_text(size):
        return "".join(
            rng.choice("aBbéÉ7") + rng.choice([" ", ", ", "_", "\n", "\0"])
            for _ in range(size)
        )

    items = [(n, make_text(rng.randint(2, 8))) for n in range(12)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "?!"),
        (None, "they re here"),
        (23, "w29986 w29987 w29988"),
    ]
    texts = (
        [make_text(rng.randrange(30)) for _ in range(100)] * 2
        + EDGE_CASE_TEXTS
        + LONG_TEXTS
    )
    rows = [(n % 150 or None, text) for n, text in enumerate(texts)]
    benchmark = Benchmark(
        make_dataframe(cluster, "benchmark", items), window_words=4, hashes_per_pass=20
    )
    report = benchmark.report(
        with_clashing_columns(
            make_dataframe(cluster, "documents", rows), "n_hit", "words", "window"
        )
    )
    columns = (
        "doc_id",
        "n_words",
        "hit_words",
        "n_hit",
        "item_ids",
        "contaminated",
        "digest",
    )
    assert_rows(
        report.select(*columns),
        [(n, *brute_force_overlap(text, items, 4), "mine") for n, text in rows],
    )


def test_removes_contaminated_spans_or_documents_and_preserves_clean_ones(spark):
    benchmark = Benchmark(
        make_dataframe(spark, "benchmark", [(1, "One, two, three, four.")]),
        window_words=3,
    )
    cases = {
        "  Say: ONE two-three! Then stop.": "  Say: Then stop.",
        "one two three four": "",
        "one two two three four three, Again": "Again",
        " one two four\n": " one two four\n",
        None: None,
    }
    docs = with_clashing_columns(documents(spark, cases), "hit_words")
    cleaned_df = benchmark.remove_spans(docs)
    assert cleaned_df.columns == docs.columns
    assert_rows(cleaned_df.select("doc_id", "text"), enumerate(cases.values()))
    assert_rows(benchmark.remove_documents(docs), docs.where("doc_id > 2").collect())
    assert Benchmark(make_dataframe(spark, "benchmark", [])).remove_documents(
        docs
    ).count() == len(cases)


def test_item_ids_are_hashed_in_lexicographic_order(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, documents=[(1, "a b c"), (2, None)], benchmark=[(9, "A"), (10, "c")]
    )
    expected = [(1, 3, 2, 2, sha256("10,9"), True), (2, 0, 0, 0, sha256(""), False)]
    assert_rows(queries.benchmark_overlap(spark, input_dir), expected)


def test_query_matches_sql_definition_and_uses_no_python_udfs(spark, written_plans):
    input_dir = data_dir("sf0.001")
    with written_plans() as plans:
        overlap = queries.benchmark_overlap(spark, input_dir)
    assert_rows(
        overlap,
        connect_duckdb(input_dir)
        .sql(build_sql_definition("benchmark_overlap"))
        .fetchall(),
    )
    assert not overlap.where("contaminated").isEmpty()
    assert_scalable(*plans, get_executed_plan(overlap))
    assert not any(
        keyword in plan
        for plan in [*plans, get_executed_plan(overlap)]
        for keyword in ("Python", "Arrow", "Pandas")
    )
