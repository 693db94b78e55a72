"""Rule-based quality filter whose thresholds follow each language and source.

Fixed rules refuse very short texts and texts that mostly repeat themselves. Of the
others, a text is refused when one of its RATIOS lies far above what is usual for
documents of its language and source. "Usual" comes from the quartiles in KLL
quantile sketches: small, built inside each task, and merged, so a source with a
third of all documents costs no more than any other. Sources with few documents
use the sketch of their whole language, merged from those of its sources.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tablewarden.llm.tables import checkpointed, stored, with_lookup
from tablewarden.llm.text_statistics import COUNTS, text_counts
from tablewarden.llm.words import by_slices

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Ratio of a text, and the least spread between its quartiles that counts as real.
RATIOS = {"symbols_per_word": 0.02, "dup_lines_per_word": 0.01, "same_as_before": 0.02}

#: A limit lies this many quartile distances above the upper quartile.
REACH = 12.0

#: Sources with fewer documents use the limits of their language.
LEAST_DOCUMENTS = 100


@F.arrow_udf(StructType([*[StructField(c, LongType()) for c in COUNTS], StructField("same_as_before", DoubleType())]))
@by_slices
def _counts(texts: pa.Array) -> pa.Array:
    found = text_counts(texts, shapes=True)
    names = [*COUNTS, "same_as_before"]
    return pa.StructArray.from_arrays([pa.array(found[name]) for name in names], names)


def measure(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Counts and ratios of each text, beside ``document`` (the row, or its ``carry`` columns), lang and source."""
    words = F.greatest("n_words", F.lit(1))
    return (
        docs.select(F.struct(*(carry or ["*"])).alias("document"), "lang", "source", _counts("text").alias("c"))
        .select("document", "lang", "source", "c.*")
        .withColumn("symbols_per_word", F.col("n_symbols") / words)
        .withColumn("dup_lines_per_word", F.col("n_dup_lines") / words)
        .withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
    )


def limits(measured: DataFrame) -> DataFrame:
    """The greatest allowed value of each ratio for every language and source: (lang, source, most_<ratio>...)."""
    by_source = checkpointed(
        measured.where("not base_failed")
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATIOS])
    )
    by_language = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(r).alias(f"all_{r}") for r in RATIOS])
    both = with_lookup(by_source, checkpointed(by_language), ["lang"])

    def limit(ratio: str, least_spread: float):
        sketch = F.when(F.col("n") >= LEAST_DOCUMENTS, F.col(ratio)).otherwise(F.col(f"all_{ratio}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + REACH * F.greatest(high - low, F.lit(least_spread))).alias(f"most_{ratio}")

    return checkpointed(both.select("lang", "source", *[limit(r, spread) for r, spread in RATIOS.items()]))


def judge(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each document with its counts, ``base_failed`` and ``kept``.

    Needs the columns text, lang and source. Returns ``document`` (the whole input row,
    or the columns named in ``carry``), the COUNTS, both flags and the limits applied.
    A null or empty text has no words and is refused. Null languages and sources form
    groups of their own. Equal rows are judged alike and all returned.
    """
    measured = stored(measure(docs, carry), "quality-rules")
    judged = with_lookup(measured, limits(measured), ["lang", "source"])
    # Documents that failed the fixed rules may be all there are of a source, which then has no limits.
    usual = F.lit(True)
    for ratio in RATIOS:
        usual &= F.coalesce(F.col(ratio) <= F.col(f"most_{ratio}"), F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & usual).drop("lang", "source")
