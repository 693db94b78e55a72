"""What sampled data says about columns: statistics and example values for requests to the model.

Counting goes in two levels, first per column and value, then per column, so the
values of one column with very many samples are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.prompts import name_based_id
from tablewarden.functions.text import strip_ws

NUMERIC_TYPE = r"(?i)^\s*(tinyint|smallint|int|integer|bigint|float|real|double|decimal|dec|numeric)\b"

# A number that DECIMAL(36, 18) holds exactly: 18 digits before and after the point.
PLAIN_DECIMAL = r"^-?[0-9]{1,18}(\.[0-9]{1,18})?\z"

COLUMN = ["full_name", "column_name"]


def column_statistics(columns: DataFrame, column_samples: DataFrame, most: int = 5) -> DataFrame:
    """Each row of ``columns`` with the statistics of its sampled values.

    Added are sampled, non_null, distinct_values, min_value, max_value and
    examples, the ``most`` most frequent values. Columns of numeric type compare
    by number and look only at plain numbers; other values, and equal numbers, by
    code point. Without samples the counts are 0, the limits null and the examples empty.
    """
    numeric = F.col("data_type").rlike(NUMERIC_TYPE).alias("numeric")
    counted = (
        column_samples.select(*COLUMN, "value")
        .join(columns.select(*COLUMN, numeric), COLUMN)
        .groupBy(*COLUMN, "numeric", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    value = F.col("value")
    number = F.when(
        F.col("numeric") & value.rlike(PLAIN_DECIMAL),
        F.struct(value.try_cast("decimal(36,18)").alias("number"), value.alias("text")),
    )
    text = F.when(~F.col("numeric"), value)
    statistics = counted.groupBy(*COLUMN).agg(
        F.sum("n").alias("sampled"),
        F.sum(F.when(value.isNotNull(), F.col("n"))).alias("non_null"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.min(number)["text"], F.min(text)).alias("min_value"),
        F.coalesce(F.max(number)["text"], F.max(text)).alias("max_value"),
    )
    rank = F.row_number().over(Window.partitionBy(*COLUMN).orderBy(F.col("n").desc(), value.asc()))
    frequent = (
        counted.where(value.isNotNull())
        .withColumn("rank", rank)
        .where(F.col("rank") <= most)
        .groupBy(*COLUMN)
        .agg(F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("ranked"))
    )
    joined = columns.join(statistics, COLUMN, "left").join(frequent, COLUMN, "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *[F.col(c) for c in columns.columns],
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("sampled", "non_null", "distinct_values")],
        "min_value",
        "max_value",
        F.coalesce(F.col("ranked.value"), F.array().cast("array<string>")).alias("examples"),
    )


def statistics_text(quote: str = '"') -> Column:
    """The statistics of a row of ``column_statistics`` in words."""

    def quoted(text: Column) -> Column:
        return F.concat(F.lit(quote), text, F.lit(quote))

    return F.concat(
        F.col("sampled").cast("string"),
        F.lit(" sampled rows, "),
        F.col("non_null").cast("string"),
        F.lit(" of them with a value, "),
        F.col("distinct_values").cast("string"),
        F.lit(" different values; smallest value: "),
        F.coalesce(quoted(F.col("min_value")), F.lit("none")),
        F.lit("; greatest value: "),
        F.coalesce(quoted(F.col("max_value")), F.lit("none")),
        F.lit("; most frequent values: "),
        F.when(F.size("examples") > 0, F.array_join(F.transform("examples", quoted), ", ")).otherwise(F.lit("none")),
    )


def column_comment_requests(
    catalog_columns: DataFrame, catalog_tables: DataFrame, column_samples: DataFrame, run_id: str
) -> DataFrame:
    """One request per column without a usable comment (null or blank), tables only."""
    tables = catalog_tables.where(~F.col("is_temporary")).select("full_name")
    blank = F.coalesce(strip_ws(F.col("comment")), F.lit("")) == F.lit("")
    columns = (
        catalog_columns.where(blank)
        .join(tables, "full_name", "left_semi")
        .select("full_name", "ordinal", "column_name", "data_type")
    )
    prompt = F.concat(
        F.lit("Write a comment for column "),
        F.col("column_name"),
        F.lit(" of table "),
        F.col("full_name"),
        F.lit(". Its data type is "),
        F.col("data_type"),
        F.lit(". What the data shows: "),
        statistics_text(),
        F.lit(".\nSay in one sentence what the column means to the business. Return only the comment text."),
    )
    request_id = name_based_id("column-comment-request", F.lit(run_id), F.col("ordinal"), F.col("full_name"))
    return column_statistics(columns, column_samples).select(
        request_id.alias("request_id"),
        "full_name",
        "ordinal",
        "column_name",
        "data_type",
        "sampled",
        "non_null",
        "distinct_values",
        "min_value",
        "max_value",
        "examples",
        prompt.alias("prompt"),
    )


def value_samples(table: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """``k`` different values of every column, as text: (column_name, ordinal, examples).

    A column's sample is the k values with the least hashes, so seed, column name
    and the set of values alone decide it, whatever their order, number of copies
    or partitions; samples of parts of a table combine into that of the whole.
    A first pass estimates how many different values there are. The second one
    then drops all hashes far above the k-th least before anything is shuffled;
    it lets through at least ten times k values on average, so to lose one of the
    k least is as unlikely as a clash of hashes.
    """
    names = table.columns
    texts = [F.col(f"`{c}`").cast("string") for c in names]
    sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(t, 12)).alias(f"c{i}") for i, t in enumerate(texts)]
    estimates = table.agg(*sketches).first()
    wanted = 10 * k + 200
    entries = []
    for i, (name, text) in enumerate(zip(names, texts)):
        rank = F.xxhash64(F.lit(seed), F.lit(name), text)
        limit = -(2**63) + int(2**64 * wanted / max(estimates[i] or 0, wanted))
        near = text.isNotNull() & (rank <= F.lit(min(limit, 2**63 - 1)))
        entries.append(F.when(near, F.struct(F.lit(i + 1).alias("ordinal"), rank.alias("rank"), text.alias("value"))))
    values = table.select(F.inline(F.array_compact(F.array(*entries)))).distinct()
    place = F.row_number().over(Window.partitionBy("ordinal").orderBy("rank", "value"))
    sampled = values.withColumn("place", place).where(F.col("place") <= k).groupBy("ordinal")
    listed = table.sparkSession.createDataFrame(
        [(name, i + 1) for i, name in enumerate(names)], "column_name string, ordinal int"
    )
    return listed.join(sampled.agg(F.collect_list("value").alias("examples")), "ordinal", "left").select(
        "column_name", "ordinal", F.coalesce("examples", F.array().cast("array<string>")).alias("examples")
    )
