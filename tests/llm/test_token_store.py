import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from scoutline.llm import queries
from scoutline.llm.queries import BYTE_TOKENIZER
from scoutline.llm.token_store import OrcLayout, TokenStore
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    make_dataframe,
    reference_token_ids,
    load_reference_tokenizer,
    random_text,
    with_clashing_columns,
    write_tables,
)
from tests.support.compare import assert_rows
from tests.support.sessions import session_with_config


def count_scanned_rows(df):
    """Run the query and return the ORC scan's output row count. Requires adaptive execution to be disabled."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_token_stream_is_ordered_by_doc_id_and_round_trips(small_batches, tmp_path):
    texts = ["no id", *EDGE_CASE_TEXTS, "twice", "twice", *LONG_TEXTS]
    doc_ids = [
        None,
        -(2**63),
        *range(1, len(EDGE_CASE_TEXTS)),
        50,
        50,
        2**62,
        2**62 + 1,
    ]
    rows = random.Random(1).sample(list(zip(doc_ids, texts)), len(texts))
    docs = with_clashing_columns(
        make_dataframe(small_batches, "documents", rows), "shard", "text_hash"
    )
    store = TokenStore.write(docs, str(tmp_path), BYTE_TOKENIZER, end_id=50256)

    encoded = [
        [*ids, 50256]
        for ids in reference_token_ids(load_reference_tokenizer(BYTE_TOKENIZER), texts)
    ]
    offsets = list(accumulate(map(len, encoded), initial=0))
    assert_rows(store.documents(), zip(doc_ids, offsets, map(len, encoded), encoded))
    assert store.shards().count() == 3
    stream = [token for ids in encoded for token in ids]
    for start, stop in [
        (1, offsets[-3] + 2),
        (offsets[4], offsets[5]),
        (7, 7),
        (len(stream), len(stream) + 9),
    ]:
        span_rows = store.span(start, stop).sort("start").collect()
        assert [token for row in span_rows for token in row.token_ids] == stream[
            start:stop
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs, str(tmp_path), BYTE_TOKENIZER, end_id=0)


def test_stripes_are_read_in_parallel_and_lookups_prune_by_index_and_bloom_filter(
    spark, tmp_path
):
    session = session_with_config(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "64k",
        },
    )
    rng = random.Random(1)
    docs = make_dataframe(
        session, "documents", [(2 * n, random_text(rng, 20)) for n in range(12_000)]
    )
    layout = OrcLayout(stripe_bytes=256 << 10, bloom_false_positives=1e-4)
    store = TokenStore.write(
        docs, str(tmp_path), BYTE_TOKENIZER, 0, shards=1, layout=layout
    )

    (orc_file,) = map(orc.ORCFile, (tmp_path / "tokens").glob("part-*"))
    assert (
        orc_file.nstripes > 2
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )
    assert store.documents().selectExpr("spark_partition_id()").distinct().count() > 2
    assert count_scanned_rows(store.documents()) == 12_000
    assert 0 < count_scanned_rows(store.documents([9000])) <= 1000
    assert (
        count_scanned_rows(store.documents([9001])) == 0
    ), "only the Bloom filter knows that an odd id is absent"


def test_query_returns_offset_and_checksum_for_each_document(spark, tmp_path):
    encoded = [
        [*ids, 0]
        for ids in reference_token_ids(
            load_reference_tokenizer(BYTE_TOKENIZER), EDGE_CASE_TEXTS
        )
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in encoded]
    expected = zip(range(len(encoded)), offsets, map(len, encoded), checksums)
    assert_rows(
        queries.stored_token_checksums(
            spark, write_tables(tmp_path, documents=enumerate(EDGE_CASE_TEXTS))
        ),
        expected,
    )
