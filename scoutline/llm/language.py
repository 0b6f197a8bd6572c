"""Compression-based language identification.

Text compresses best when the compressor is primed with text in the same language. Each language is represented by
a zstandard raw-content dictionary (plain sample text), and the one with the smallest output is the prediction.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.corpus import sanitize_text, with_struct_fields
from scoutline.llm.tasks import map_texts, broadcast_per_worker, struct_array
from scoutline.llm.words import normalize_texts
from scoutline.operators.ordering import top_n_per_group

UNDETERMINED = "und"
MIN_MARGIN = 0.01
EXCERPT_CHARS = 200
# In larger blocks, the compressor finds matches within the text itself and the dictionary stops mattering.
BLOCK_BYTES = 2048

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_DRAWS = 2**53
# Without compressible padding, zstandard stores short texts uncompressed regardless of the dictionary.
_PADDING = bytes(64)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class _Worker:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = np.array([*sorted(dictionaries), UNDETERMINED])
        self._compressors = [
            _build_compressor(dictionaries[language])
            for language in sorted(dictionaries)
        ]

    def _sizes(self, texts: list[bytes]) -> np.ndarray:
        """Return compressed sizes by text (row) and dictionary (column), padded with two columns of infinity."""
        starts = [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, len(text), BLOCK_BYTES)
        ]
        blocks = [
            b" " + texts[row][start : start + BLOCK_BYTES] + _PADDING
            for row, start in starts
        ]
        row_ids = np.array([row for row, _ in starts], np.int64)
        sizes = np.full((len(texts), len(self._compressors) + 2), np.inf)
        for column, compressor in enumerate(self._compressors):
            sizes[:, column] = np.bincount(
                row_ids,
                [len(compressor.compress(block)) for block in blocks],
                len(texts),
            )
        return sizes

    def predict(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        valid = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self._compressors)
        sizes = self._sizes(
            normalize_texts(texts.filter(valid)).cast(pa.binary()).to_pylist()
        )
        best, second_best = np.sort(sizes, axis=1)[:, :2].T
        indices = np.full(len(texts), -1)
        margins = np.zeros(len(texts))
        indices[valid], margins[valid] = sizes.argmin(axis=1), 1 - best / second_best
        return struct_array(
            lang_pred=self._languages[indices],
            score=margins,
            rejected=~valid | (margins < min_margin),
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        sample_texts: int = 1000,
        excerpts: int = 600,
        max_languages: int = 500,
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        About ``sample_texts`` distinct texts per language are sampled by hash. Each dictionary is built from at most
        ``excerpts`` chunks of ``EXCERPT_CHARS`` characters, taken from anywhere in those texts. Row order and
        duplicates do not affect the result. To bound the model size, raises ``ValueError`` if there are more than
        ``max_languages`` languages.
        """
        texts = labelled.select(
            F.col("lang").cast("string"), sanitize_text("text").alias("text")
        )
        texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        counts = (
            texts.groupBy("lang")
            .agg(F.approx_count_distinct("text"))
            .limit(max_languages + 1)
            .collect()
        )
        if len(counts) > max_languages:
            raise ValueError(f"The rows have more than {max_languages} languages")
        if not counts:
            return cls({})

        fractions = F.create_map(
            *(
                F.lit(item)
                for lang, count in counts
                for item in (lang, sample_texts / count)
            )
        )
        sampled = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(_DRAWS))
            < fractions[F.col("lang")] * _DRAWS
        )
        chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{EXCERPT_CHARS}}}"), 0)
        candidates = sampled.select(
            "lang", F.explode(chunks).alias("excerpt")
        ).distinct()
        selected = top_n_per_group(
            candidates, ["lang"], [F.xxhash64("excerpt"), "excerpt"], excerpts, "place"
        )

        excerpts_by_lang = defaultdict(list)
        for row in sorted(selected.collect(), key=lambda row: row.place):
            excerpts_by_lang[row.lang].append(row.excerpt)
        contents = normalize_texts(
            pa.array([" ".join(parts) for parts in excerpts_by_lang.values()])
        )
        return cls(dict(zip(excerpts_by_lang, contents.cast(pa.binary()).to_pylist())))

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` based on each row's full ``text``, without a shuffle.

        The score (0 to 1) is the fraction of bytes the best language saves over the second best, or 1 if the model has
        only one language. Rows scoring below ``min_margin`` are rejected but still report the best language, with ties
        broken by name. Null texts, texts with no letters, and all texts scored by an empty model are rejected as
        ``und`` with score 0. Existing columns with the same names are replaced.
        """
        return with_struct_fields(docs, self._prediction(docs.sparkSession, min_margin))

    def keep(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Filter out the rows that ``identify`` would reject, without adding any columns."""
        return docs.filter(~self._prediction(docs.sparkSession, min_margin)["rejected"])

    def _prediction(self, spark: SparkSession, min_margin: float) -> Column:
        worker = broadcast_per_worker(spark, _Worker, dict(self.dictionaries))
        return map_texts(
            "text",
            lambda texts: worker.value.predict(texts, min_margin),
            _PREDICTION_SCHEMA,
        )
