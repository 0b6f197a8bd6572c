"""Small synthetic corpora and reference implementations of the text operators."""

import hashlib
import os
import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoutline.llm.corpus import TEXT_TABLES

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "They're here, we've won; I'LL say it's 2024!  Twice.\n\n  Indented\tline \n",
    "naïve café é İstanbul ΟΔΟΣ ẞ ﬁ 中文。 🙂\u200d🙂 a\xa0 b \u3000c\x85 d \x1c\x00 ×. ÷,",
    "a<|endoftext|>b  <|endoftext|> .<|startoftext|><|ENDOFTEXT|> <|endoftext",
    "-" * 130 + " " * 40 + "a" * 70 + "\n" * 9 + "x",
]
# One text whose word count exceeds any batch size, and one that is a single very long word.
LONG_TEXTS = [" ".join(f"w{n % 30_011}" for n in range(60_000)), "ab" * 50_000]


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi tu re sa no vi pe du"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing fields with nulls."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark, table_name: str, rows):
    return spark.createDataFrame(
        make_arrow_table(TEXT_TABLES[table_name], rows)
    ).coalesce(2)


def documents(spark, texts):
    return make_dataframe(spark, "documents", enumerate(texts))


def with_clashing_columns(df, *names):
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        dict.fromkeys(["digest", "key_hash", "count", "a.b", *names], F.lit("mine"))
    )


def write_tables(data_dir, **tables) -> str:
    for name, schema in TEXT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for name in TEXT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def load_reference_tokenizer(filename: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }
