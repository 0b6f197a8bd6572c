import random

import pytest
from pyspark.sql import functions as F

from scoutline.llm import queries
from scoutline.llm.corpus import read_table
from scoutline.llm.language import EXCERPT_CHARS, LanguageIdentifier
from tests.llm.support import (
    documents,
    make_dataframe,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, data_dir

SYLLABLES = {
    "north": "ka lo mi tu re sa no vi",
    "south": "zé ço ñu bé gh ür ya wé",
    "east": "да не ми ро ку ла",
}


def labelled_rows():
    rng = random.Random(1)
    return [
        (None, random_text(rng, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(40)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(1, None, "void"), (2, "123", "digits"), (3, "no language", None)]
    return LanguageIdentifier.train(
        make_dataframe(spark, "documents", labelled_rows() + invalid_rows)
    )


def test_predicts_language_of_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    predictions = queries.predicted_languages(spark, input_dir).join(
        read_table(spark, input_dir, "documents"), "doc_id"
    )
    metric_exprs = (
        "avg(int(lang = lang_pred))",
        "avg(int(rejected))",
        "every(score BETWEEN 0 AND 1)",
    )
    accuracy, rejection_rate, scores_in_range = (
        predictions.filter("held_out").selectExpr(*metric_exprs).first()
    )
    assert accuracy > 0.98 and rejection_rate < 0.02 and scores_in_range


def test_handles_edge_cases_and_does_not_truncate_long_texts(small_batches, identifier):
    rng = random.Random(2)
    mostly_south = (
        random_text(rng, 20_000, SYLLABLES["north"])
        + " "
        + random_text(rng, 90_000, SYLLABLES["south"])
    )
    cases = {
        None: "und",
        "": "und",
        "12 + 3!": "und",
        "KALOMI!! TURESA!!": "north",
        "данеми рокула": "east",
    }
    docs = with_clashing_columns(
        documents(small_batches, [*cases, mostly_south]), "score", "rejected"
    )
    columns = "doc_id", "lang_pred", "score = 0", "rejected", "`a.b`"
    predictions = identifier.identify(docs.union(docs)).selectExpr(*columns)
    expected = [
        (n, lang, lang == "und", lang == "und", "mine")
        for n, lang in enumerate([*cases.values(), "south"])
    ]
    assert_rows(predictions, expected * 2)
    assert_rows(
        identifier.keep(docs).select("doc_id", "rejected"),
        [(n, "mine") for n in (3, 4, 5)],
    )
    assert set(identifier.dictionaries) == set(SYLLABLES)


def test_low_margin_prediction_is_rejected_but_still_reports_language(
    spark, identifier
):
    docs = documents(spark, ["kalomi turesa novika"])
    north_dictionary = identifier.dictionaries["north"]
    cases = {
        ("b", "a"): ("a", 0.0, True),
        ("only",): ("only", 1.0, False),
        (): ("und", 0.0, True),
    }
    for languages, expected in cases.items():
        predictions = LanguageIdentifier(
            dict.fromkeys(languages, north_dictionary)
        ).identify(docs)
        assert_rows(predictions.select("lang_pred", "score", "rejected"), [expected])


def test_model_is_bounded_and_ignores_row_order_and_duplicates(spark):
    labelled_df = make_dataframe(spark, "documents", labelled_rows())
    duplicated_df = labelled_df.union(
        make_dataframe(spark, "documents", labelled_rows()[:1] * 500)
    ).orderBy(F.desc("text"))
    first, second = (
        LanguageIdentifier.train(df, sample_texts=15, excerpts=5)
        for df in (labelled_df, duplicated_df)
    )
    assert first == second
    assert all(
        0 < len(content.decode()) <= 5 * (EXCERPT_CHARS + 1)
        for content in first.dictionaries.values()
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageIdentifier.train(labelled_df, max_languages=2)
