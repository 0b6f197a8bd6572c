"""Test the pipeline on a synthetic corpus with cases targeting each stage."""

import random

import pytest

import corpus_pipeline
from scoutline.llm import queries
from scoutline.llm.__main__ import main
from scoutline.llm.corpus import read_table
from scoutline.sources.scratch import materialize
from tests.llm.support import (
    reference_token_ids,
    load_reference_tokenizer,
    random_text,
    with_clashing_columns,
    write_tables,
)
from tests.support.compare import assert_rows

SYLLABLES = {"north": "ka lo mi tu re sa", "south": "zé ço ñu bé gha ür"}


def test_each_stage_drops_expected_rows_and_remaining_rows_are_encoded(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, random_text(rng, 150, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    clean_rows += [
        (None, random_text(rng, 150, SYLLABLES["north"]), None),
        (80, random_text(rng, 30_000, SYLLABLES["south"]), "south"),
    ]
    benchmark_text = random_text(rng, 15, SYLLABLES["north"])
    bad_rows_by_stage = {
        "quality_classifier": [
            (100, clean_rows[0][1].upper().replace(" ", "!! "), "north"),
            (101, None, "north"),
        ],
        "language_id": [(102, " ".join(map(str, range(99))), "numbers")],
        "minhash_near_dedup": [
            clean_rows[1],
            (103, *clean_rows[2][1:]),
            (104, clean_rows[3][1] + " bé", "south"),
        ],
        "benchmark_decontamination": [
            (
                105,
                f"{random_text(rng, 150, SYLLABLES['north'])} {benchmark_text}",
                "north",
            )
        ],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    input_dir = write_tables(
        tmp_path,
        documents=rows,
        labels=[(n, 1) for n in range(60)],
        benchmark=[(1, benchmark_text)],
    )

    docs = with_clashing_columns(
        read_table(spark, input_dir, "documents"),
        "score",
        "kept",
        "accepted",
        "n_tokens",
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs, input_dir), name)
        del bad_rows_by_stage[name]
        assert filtered_df.columns == docs.columns
        assert_rows(
            filtered_df.select("doc_id", "text", "lang"),
            clean_rows
            + [row for bad_rows in bad_rows_by_stage.values() for row in bad_rows],
        )
        docs = filtered_df
    encoded = reference_token_ids(
        load_reference_tokenizer(queries.BYTE_TOKENIZER),
        [text for _, text, _ in clean_rows],
    )
    expected = [(row[0], ids, len(ids), True) for row, ids in zip(clean_rows, encoded)]
    assert_rows(
        encode(spark, docs, input_dir).select(
            "doc_id", "token_ids", "n_tokens", "lossless"
        ),
        expected,
    )


@pytest.mark.parametrize("query", [*queries.QUERIES.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_query_runs_from_cli(spark, tmp_path):
    main(
        [
            "token_budgets",
            write_tables(tmp_path, documents=[(7, "two words")]),
            f"{tmp_path}/counts",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/counts"), [(7, 9, 2, False, 9, 2)])
