"""Read the elements of JSON array files as rows of ``path``, ``file_pos`` and ``element`` (JSON text).

Spark's JSON reader loads a whole array in one task and does not report element positions, but a mapping file grows
with every game. This module reads a file in parallel, in chunks split at commas. A chunk alone does not show its
nesting depth or whether it starts inside a string, so its outermost delimiters are recorded for both quote states.
Running totals over these small summaries then determine the element boundaries and positions.
"""

from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutline.sources.filesystem import escape_glob
from scoutline.sources.scratch import materialize, temporarily_stored
from scoutline.sources.table import empty_dataframe

_CHUNK_KEY = ["path", "block_start", "chunk_no"]
_STRUCTURE_DDL = (
    "struct<depth_change: bigint, level: bigint, brackets: string, cuts: array<int>>"
)
_CHUNK_FIELDS = f"path string, block_start long, chunk_no long, text binary, quotes long, outlines array<{_STRUCTURE_DDL}>"
_STRUCTURE_ARROW_TYPE = pa.struct(
    {
        "depth_change": pa.int64(),
        "level": pa.int64(),
        "brackets": pa.string(),
        "cuts": pa.list_(pa.int32()),
    }
)
_IS_STRUCTURAL_BYTE = bytes(byte in b'"[]{},' for byte in range(256))
_NOT_AN_ARRAY = "Not a JSON array: "


def read_array_elements(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the array elements, of any JSON type, from plain or gzipped files.

    Raises ``ValueError`` if a file is not a single complete array, since continuing would silently drop a whole league.
    """
    if not paths:
        return empty_dataframe(spark, "path string, file_pos bigint, element string")
    scan = spark.read.text([escape_glob(path) for path in paths], lineSep=",")
    fragments = scan.selectExpr(
        "_metadata.file_path path",
        "_metadata.file_block_start block_start",
        "binary(value)",
    )
    with temporarily_stored(
        fragments.mapInArrow(_scan_chunks, _CHUNK_FIELDS), "chunks"
    ) as chunks:
        non_empty_paths = {
            unquote(urlsplit(row.path).path)
            for row in chunks.select("path").distinct().collect()
        }
        for uri in scan.inputFiles():
            if unquote(urlsplit(uri).path) not in non_empty_paths:
                raise ValueError(_NOT_AN_ARRAY + uri)
        try:
            return materialize(_assemble_elements(chunks, _starts(chunks)), "elements")
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise ValueError(error.getMessageParameters()["errorMessage"]) from None


def _summarise_structure(offsets: np.ndarray, tokens: np.ndarray) -> dict:
    """Summarise the outermost brackets and commas. A bracket has the same nesting level as the commas it encloses."""
    is_open = np.isin(tokens, list(b"[{"))
    is_close = np.isin(tokens, list(b"]}"))
    levels = np.cumsum(is_open) - np.cumsum(is_close) + is_close
    min_level = int(levels.min()) if len(levels) else None
    is_outermost = levels == min_level
    return {
        "depth_change": int(is_open.sum() - is_close.sum()),
        "level": min_level,
        "brackets": tokens[is_outermost & (is_open | is_close)][:3].tobytes().decode(),
        "cuts": offsets[is_outermost] + 1,
    }


def _scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's fragments into chunks and summarise each as if it started outside and inside a string."""
    started_paths = set()
    for chunk_no, batch in enumerate(batches):
        splits = (
            pa.table(batch)
            .group_by(_CHUNK_KEY[:2], use_threads=False)
            .aggregate([("value", "list")])
        )
        texts = pc.binary_join(splits["value_list"], b",").to_pylist()
        for path, block_start, text in zip(
            splits["path"].to_pylist(), splits["block_start"].to_pylist(), texts
        ):
            if block_start or path in started_paths:
                text = b"," + text
            else:
                started_paths.add(path)
            masked_text = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
            offsets = np.flatnonzero(
                np.frombuffer(masked_text.translate(_IS_STRUCTURAL_BYTE), bool)
            )
            tokens = np.frombuffer(masked_text, np.uint8)[offsets]
            is_quote = tokens == ord('"')
            unquoted_masks = [
                ~is_quote & (np.cumsum(is_quote) % 2 == in_string)
                for in_string in (0, 1)
            ]
            summaries = pa.array(
                [
                    [
                        _summarise_structure(offsets[mask], tokens[mask])
                        for mask in unquoted_masks
                    ]
                ],
                pa.list_(_STRUCTURE_ARROW_TYPE),
            )
            columns = [
                [path],
                [block_start],
                [chunk_no],
                [text],
                [is_quote.sum()],
                summaries,
            ]
            yield pa.record_batch(columns, [*_CHUNK_KEY, "text", "quotes", "outlines"])


def _starts(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's initial quote state, whether its delimiters are top-level, and how many such precede it."""
    file_window = Window.partitionBy("path").orderBy(*_CHUNK_KEY[1:])
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries_expr = "transform(outlines, o -> struct(o.depth_change, o.level, o.brackets, size(o.cuts) AS n))"
    summaries = chunks.selectExpr(*_CHUNK_KEY, "quotes", f"{summaries_expr} AS notes")
    summaries = summaries.withColumn(
        "reading",
        (F.coalesce(F.sum("quotes").over(preceding), F.lit(0)) % 2).cast("int"),
    )
    summaries = summaries.withColumn("note", F.get("notes", "reading"))
    depth = F.coalesce(F.sum("note.depth_change").over(preceding), F.lit(0))
    summaries = summaries.withColumn(
        "is_outermost", F.coalesce(depth + F.col("note.level") <= 1, F.lit(False))
    )
    top_level_summary = F.when(F.col("is_outermost"), F.col("note"))
    return summaries.select(
        *_CHUNK_KEY,
        "reading",
        "is_outermost",
        F.coalesce(F.sum(top_level_summary["n"]).over(preceding), F.lit(0)).alias(
            "cuts_before"
        ),
        (F.sum(top_level_summary["n"]).over(whole_file) - 1).alias("n_elements"),
        (
            F.array_join(
                F.collect_list(top_level_summary["brackets"]).over(whole_file), ""
            )
            == "[]"
        ).alias("is_array"),
    )


def _assemble_elements(chunks: DataFrame, start_states: DataFrame) -> DataFrame:
    """Split chunks into elements, reassemble those that span chunks, and validate that nothing is outside the array."""
    with_bounds = chunks.join(start_states, _CHUNK_KEY).selectExpr(
        "*",
        "array(0) || IF(is_outermost, outlines[reading].cuts, array()) || array(length(text) + 1) AS bounds",
    )
    part_expr = "substr(text, bounds[n] + 1, next - bounds[n] - 1)"
    split_expr = f"transform(slice(bounds, 2, size(bounds)), (next, n) -> {part_expr})"
    parts = with_bounds.selectExpr(
        *start_states.columns, f"posexplode({split_expr}) AS (part_no, part)"
    )
    sorted_parts = F.sort_array(
        F.collect_list(
            F.struct(*_CHUNK_KEY[1:], F.col("part").cast("string").alias("part"))
        )
    )
    elements = parts.groupBy(
        "path",
        F.expr("cuts_before + part_no - 1 AS file_pos"),
        "n_elements",
        "is_array",
    ).agg(F.array_join(sorted_parts["part"], "").alias("element"))
    is_inside = F.expr("file_pos BETWEEN 0 AND n_elements - 1")
    is_blank = F.col("element").rlike(r"\A\s*\z")
    is_valid = F.col("is_array") & (is_inside | is_blank)
    is_element = is_inside & ~(is_blank & (F.col("n_elements") == 1))
    validating_filter = F.when(is_valid, is_element).otherwise(
        F.raise_error(F.concat(F.lit(_NOT_AN_ARRAY), "path"))
    )
    return elements.filter(validating_filter).select("path", "file_pos", "element")
