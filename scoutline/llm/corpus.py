"""Schemas and a reader for the text tables, plus column helpers shared by all text operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.sources.inputs import input_path

TEXT_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TEXT_TABLES`` with its declared schema."""
    return spark.read.schema(TEXT_TABLES[name]).parquet(input_path(data_dir, name))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as the text operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit content hash. Results keyed by it need no ids, and duplicate texts share one row."""
    return F.substring(F.unhex(F.sha2(sanitize_text(text), 256)), 1, 16)


def private_name(label: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"{label}_{uuid4().int % 10**15}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing any of the same name. The struct is evaluated once per row."""
    temp_column = private_name("fields")
    with_struct = df.withColumn(temp_column, F.explode(F.array(struct)))
    field_names = with_struct.schema[temp_column].dataType.names
    return (
        with_struct.drop(*field_names).select("*", f"{temp_column}.*").drop(temp_column)
    )
