"""Test encoding, decoding and token counting against the ``tokenizers`` library."""

import json
import random
import sys
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers.models import BPE

from scoutline.llm import bpe, queries, segments, token_counts
from scoutline.llm.bpe import BytePairCodec
from scoutline.llm.merges import Merges
from scoutline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from scoutline.llm.token_counts import (
    TokenCounter,
    longest_prefix_within,
    count_prefix_tokens,
)
from scoutline.llm.tokenizer_file import byte_alphabet, read_tokenizer
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    sha256,
    with_clashing_columns,
    write_tables,
)
from tests.support.compare import assert_rows

TRICKY_PARTS = [
    *" \n\t\xa0 '.,!$-<|>1aAerlvé×\u0301Σ中🙂",
    "  ",
    "'re",
    "'ll",
    "\n",
    "the",
    "ing",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.sampled_from(TRICKY_PARTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoders(request):
    return bpe._Worker(read_tokenizer(request.param)), load_reference_tokenizer(
        request.param
    )


@pytest.fixture(scope="module")
def counters():
    return token_counts._Worker(
        read_tokenizer(BYTE_TOKENIZER)
    ), load_reference_tokenizer(BYTE_TOKENIZER)


def counts_of_prefixes(tokenizer, text):
    return list(
        map(
            len,
            reference_token_ids(
                tokenizer, [text[: end + 1] for end in range(len(text or ""))]
            ),
        )
    )


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=8))
def test_encoding_and_decoding_match_reference(encoders, texts):
    worker, reference = encoders
    expected = [
        {"token_ids": ids, "decoded": reference.decode(ids, skip_special_tokens=False)}
        for ids in reference_token_ids(reference, texts)
    ]
    assert worker.round_trip(pa.array(texts)).to_pylist() == expected


def test_encoding_matches_reference_across_unicode_range(encoders):
    worker, reference = encoders
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 397)]
    texts = [
        "".join(
            f"a{chr(code_point)} {chr(code_point)}. "
            for code_point in code_points[start::20]
        )
        for start in range(20)
    ]
    assert worker.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        reference, texts
    )


@pytest.mark.parametrize("seed", range(8))
def test_encode_and_prefix_counts_match_reference_for_random_merges_with_unreachable_tokens(
    seed,
):
    rng = random.Random(seed)
    vocab = {char: n for n, char in enumerate(byte_alphabet())}
    merges = []
    tokens = ["a", "b"]
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if len(left + right) < 7 and left + right not in vocab:
            vocab[left + right] = len(vocab)
            merges.append((left, right))
            tokens.append(left + right)
    model = Merges({"vocab": vocab, "merges": merges, "end_of_word_suffix": None})
    reference = BPE(vocab, merges)
    for piece in map("".join, product("ab", repeat=9)):
        assert model.encode(piece) == [token.id for token in reference.tokenize(piece)]
        assert model.prefix_counts(piece) == [
            len(reference.tokenize(piece[:end])) for end in range(10)
        ]


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
def test_prefix_counts_match_reference(counters, texts):
    worker, reference = counters
    assert worker.prefix_counts(pa.array(texts)).to_pylist() == [
        counts_of_prefixes(reference, text) for text in texts
    ]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(segments, "CACHED_SEGMENTS", 4)
    cache = segments.SegmentCache()
    for start in range(5):
        texts = pa.array(
            ["".join(" " + "x" * size for size in range(start + 1, start + 7)), ""]
        )
        sizes, offsets = cache.apply(lambda segment: [len(segment)], texts)
        assert (list(sizes), list(offsets)) == (
            list(range(start + 2, start + 8)),
            [0, 6, 6],
        )
    assert len(cache._known) <= 8


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_column_functions_handle_edge_cases_and_long_texts(small_batches, name):
    codec = BytePairCodec(small_batches, name)
    reference = load_reference_tokenizer(name)
    texts = EDGE_CASE_TEXTS * 2 + LONG_TEXTS
    encoded_df = documents(small_batches, texts).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    expected_ids = reference_token_ids(reference, texts)
    expected = [
        (n, ids, reference.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(expected_ids)
    ]
    assert_rows(encoded_df.withColumn("decoded", codec.decode("ids")), expected)

    # Token 158 is the leading byte of a multi-byte character.
    malformed_df = small_batches.sql(
        "VALUES (array(64, NULL, -1, 999999, 158, 65)), (NULL)"
    )
    assert_rows(
        malformed_df.select(codec.decode("col1")),
        [(reference.decode([64, 158, 65]),), ("",)],
    )


def test_token_budget_and_truncation_match_prefix_counts(small_batches, counters):
    counter = TokenCounter(small_batches, BYTE_TOKENIZER)
    limit = 4
    docs = with_clashing_columns(documents(small_batches, EDGE_CASE_TEXTS), "n_tokens")
    expected = []
    for text in EDGE_CASE_TEXTS:
        counts = [0, *counts_of_prefixes(counters[1], text)]
        max_prefix_len = max(
            size for size, count in enumerate(counts) if count <= limit
        )
        expected.append(
            (
                counts[-1],
                counts[-1] > limit,
                max_prefix_len,
                counts[max_prefix_len],
                max_prefix_len,
                counts[:8][-1],
            )
        )
    budget_df = docs.withColumns(
        {
            "budget": counter.budget("text", limit),
            "counts": counter.prefix_counts("text"),
        }
    )
    derived_columns = longest_prefix_within(
        F.col("counts"), F.lit(limit)
    ), count_prefix_tokens(F.col("counts"), F.lit(7))
    assert_rows(budget_df.select("budget.*", *derived_columns), expected)
    expected_truncated = [
        (text and text[: row[2]], "mine")
        for text, row in zip(EDGE_CASE_TEXTS, expected)
    ]
    assert_rows(
        counter.truncate(docs, limit).select("text", "n_tokens"), expected_truncated
    )


def test_queries_return_token_counts_and_digests_for_every_row(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS + ["a"]
    rows = [*enumerate(texts[:-1]), (None, "a")]
    input_dir = write_tables(tmp_path, documents=rows)
    word_tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    tokenized_rows = zip(
        rows, reference_token_ids(load_reference_tokenizer(BYTE_TOKENIZER), texts)
    )
    budgets = queries.token_budgets(spark, input_dir).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
    assert_rows(
        budgets,
        [
            (n, len((text or "").encode()), len(ids), len(ids) > 1024)
            for (n, text), ids in tokenized_rows
        ],
    )
    expected_digests = [
        (
            n,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(word_tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for (n, _), ids in zip(rows, reference_token_ids(word_tokenizer, texts))
    ]
    assert_rows(queries.round_trip_digests(spark, input_dir), expected_digests)


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    spec["added_tokens"][0]["content"] = "two words"
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="step ByteLevel, token 'two words'"):
        BytePairCodec(spark, str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="prefixes"):
        TokenCounter(spark, WORD_TOKENIZER)
