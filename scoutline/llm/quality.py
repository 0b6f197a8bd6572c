"""Quality filter that rejects documents with high perplexity under a model trained on trusted text.

Perplexity varies by language, so each language gets its own threshold, based on a quantile of held-out trusted
texts. Using a quantile of the corpus itself would reject a fixed fraction, however clean the corpus is.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.llm.corpus import (
    private_name,
    text_digest,
    sanitize_text,
    with_struct_fields,
)
from scoutline.llm.joins import (
    briefly_stored,
    get_labelled_texts,
    sparse_join,
    materialize_compact,
)
from scoutline.llm.kneser_ney import GRAMS_PER_SHARD, KneserNeyModel
from scoutline.llm.perplexity import WORDS_PER_LANE, perplexities
from scoutline.operators.skew import skew_join


def get_trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``lang`` for the distinct texts with ``quality`` 1 in ``labels``."""
    return (
        get_labelled_texts(docs, labels, "quality", "lang")
        .filter("label = 1")
        .select("text", "lang")
    )


def _verdict_key() -> Column:
    """Build the join key of text digest and language, which together determine a row's verdict."""
    language = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    return F.struct(text_digest("text").alias("digest"), language.alias("lang"))


@dataclass(frozen=True)
class QualityFilter:
    """Filters documents by perplexity against a trusted corpus. Both inputs need ``text`` and ``lang`` columns.

    One in ``held_out_of`` trusted texts is held out from training. A language's threshold is ``tolerance`` times the
    ``quantile`` of its held-out perplexities, or times the median of all its documents if it has no held-out texts.
    The threshold is inclusive. Null and empty languages are grouped as one additional language. Texts are never
    truncated. Null texts and texts without words have no perplexity and are rejected.

    The last two fields affect only partitioning. For a model with billions of n-grams, increase both 16x.
    """

    quantile: float = 0.95
    tolerance: float = 2.0
    held_out_of: int = 5
    order: int = 3
    grams_per_shard: int = GRAMS_PER_SHARD
    words_per_lane: int = WORDS_PER_LANE

    def assess(self, docs: DataFrame, trusted: DataFrame) -> DataFrame:
        """Add or overwrite the ``n_words``, ``perplexity``, ``max_perplexity`` and ``accepted`` columns."""
        key_col = private_name("case")
        verdict_col = private_name("verdict")
        verdicts = self._verdicts(docs, trusted).toDF(key_col, verdict_col)
        return with_struct_fields(
            docs.withColumn(key_col, _verdict_key()).join(verdicts, key_col),
            F.col(verdict_col),
        ).drop(key_col, verdict_col)

    def keep(self, docs: DataFrame, trusted: DataFrame) -> DataFrame:
        """Return the accepted rows unchanged, including duplicates."""
        rejected = (
            self._verdicts(docs, trusted).filter("NOT verdict.accepted").select("case")
        )
        return sparse_join(docs, _verdict_key(), rejected, "anti")

    def _verdicts(self, docs: DataFrame, trusted: DataFrame) -> DataFrame:
        is_held_out = (
            F.pmod(F.xxhash64(sanitize_text("text")), F.lit(self.held_out_of)) == 0
        )
        with briefly_stored(trusted.select("text", "lang"), "trusted") as texts:
            model = KneserNeyModel.train(
                texts.filter(~is_held_out), self.order, self.grams_per_shard
            )
            held_out = materialize_compact(texts.filter(is_held_out), "held-out")
        texts = docs.select("text").union(held_out.select("text"))
        scores = perplexities(texts, model, self.grams_per_shard, self.words_per_lane)

        def join_scores(df: DataFrame) -> DataFrame:
            return (
                df.select(_verdict_key().alias("case"))
                .select("case.*")
                .distinct()
                .join(scores, "digest")
            )

        def compute_language_quantiles(
            df: DataFrame, quantile: float, output_col: str
        ) -> DataFrame:
            # An exact percentile keeps a count per distinct value, so round to limit the cardinality to a few thousand.
            return df.groupBy("lang").agg(
                F.exp(F.percentile(F.round(F.ln("perplexity"), 2), quantile)).alias(
                    output_col
                )
            )

        doc_scores = materialize_compact(join_scores(docs), "cases")
        held_out_quantiles = compute_language_quantiles(
            join_scores(held_out), self.quantile, "high"
        )
        language_stats = compute_language_quantiles(doc_scores, 0.5, "median").join(
            held_out_quantiles, "lang", "left"
        )
        thresholds = language_stats.select(
            "lang",
            (self.tolerance * F.coalesce("high", "median")).alias("max_perplexity"),
        )
        accepted = F.coalesce(
            F.col("perplexity") <= F.col("max_perplexity"), F.lit(False)
        ).alias("accepted")
        verdicts = skew_join(doc_scores, thresholds, ["lang"]).select(
            F.struct("digest", "lang").alias("case"),
            F.struct("n_words", "perplexity", "max_perplexity", accepted).alias(
                "verdict"
            ),
        )
        return materialize_compact(verdicts, "verdicts")
