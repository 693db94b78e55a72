"""Catalog-side jobs: which tables to govern, how well they are documented, when last governed.

The catalog listing is small next to the action log, but nothing here assumes
it: matches against the action log reduce the log to one row per table name
first (a partial aggregation), then join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.functions.grading import is_proposal
from tablewarden.functions.text import strip_ws, word_list
from tablewarden.functions.time import UNIT_MICROS, whole_days_between

# Comments that say nothing, compared trimmed and lower-cased.
VAGUE_COMMENTS = ("table for storing data", "generated table", "data", "todo", "tmp", "table.")
MIN_DISTINCT_WORDS = 3


def governed_tables(catalog_tables: DataFrame) -> DataFrame:
    """Catalog entries that are real tables (temporary views excluded)."""
    return catalog_tables.where(~F.col("is_temporary"))


def table_inventory(
    catalog_tables: DataFrame,
    catalog: str | None = None,
    schema: str | None = None,
    exclude: list[str] | None = None,
) -> DataFrame:
    """Fully qualified names (catalog.schema.table) of the tables to govern.

    ``catalog`` and ``schema`` restrict the listing to one catalog and schema
    (compared exactly); left unset, every non-temporary table with a known
    catalog and schema is listed (a name without them cannot be qualified).
    """
    tables = governed_tables(catalog_tables).where(
        F.col("catalog_name").isNotNull() & F.col("schema_name").isNotNull()
    )
    if catalog is not None:
        tables = tables.where(F.col("catalog_name") == F.lit(catalog))
    if schema is not None:
        tables = tables.where(F.col("schema_name") == F.lit(schema))
    out = tables.select(
        F.concat_ws(".", "catalog_name", "schema_name", "table_name").alias("table_name"), "table_type"
    )
    if exclude:
        out = out.where(~F.col("table_name").isin(*exclude))
    return out


def live_table_inventory(spark: SparkSession, catalog: str | None = None, schema: str | None = None) -> DataFrame:
    """The same listing read from the session's own catalog (temporary views excluded)."""
    if schema:
        tables = spark.catalog.listTables(schema if not catalog else f"{catalog}.{schema}")
    else:
        tables = spark.catalog.listTables()
    cat = catalog or spark.catalog.currentCatalog()
    db = schema or spark.catalog.currentDatabase()
    rows = [(f"{cat}.{db}.{t.name}", t.tableType) for t in tables if not t.isTemporary]
    schema_ = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("table_type", T.StringType())]
    )
    return spark.createDataFrame(rows, schema_)


def live_listing(spark: SparkSession, schema: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Tables and columns of a schema in the session's own catalog, as catalog_tables and catalog_columns list them.

    These are catalog calls, one for the schema and one per table, made by the driver.
    """
    schema = schema or f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}"
    tables, columns = [], []
    for t in spark.catalog.listTables(schema):
        full_name = ".".join(filter(None, [t.catalog, *(t.namespace or []), t.name]))
        database = t.namespace[-1] if t.namespace else None
        tables.append((full_name, t.catalog, database, t.name, t.tableType, t.isTemporary, t.description))
        for place, c in enumerate(spark.catalog.listColumns(full_name), start=1):
            columns.append((full_name, c.name, place, c.dataType, c.nullable, c.description))
    return (
        spark.createDataFrame(
            tables,
            "full_name string, catalog_name string, schema_name string, table_name string, table_type string, "
            "is_temporary boolean, comment string",
        ),
        spark.createDataFrame(
            columns,
            "full_name string, column_name string, ordinal int, data_type string, is_nullable boolean, comment string",
        ),
    )


def comment_state(comment: Column) -> Column:
    """MISSING, EMPTY, VAGUE or CANDIDATE (left to a judge for the other criteria)."""
    trimmed = strip_ws(comment)
    words = word_list(comment)
    distinct_words = F.size(F.array_distinct(F.transform(words, lambda w: F.lower(w))))
    return (
        F.when(comment.isNull(), F.lit("MISSING"))
        .when(trimmed == F.lit(""), F.lit("EMPTY"))
        .when(
            F.lower(trimmed).isin(*VAGUE_COMMENTS) | (distinct_words < F.lit(MIN_DISTINCT_WORDS)),
            F.lit("VAGUE"),
        )
        .otherwise(F.lit("CANDIDATE"))
    )


def comment_rules(catalog_tables: DataFrame) -> DataFrame:
    comment = F.col("comment")
    return governed_tables(catalog_tables).select(
        "full_name",
        comment_state(comment).alias("comment_state"),
        F.coalesce(F.size(word_list(comment)), F.lit(0)).cast("int").alias("word_count"),
        F.coalesce(F.length(comment), F.lit(0)).cast("int").alias("char_count"),
    )


def comment_coverage(catalog_tables: DataFrame) -> DataFrame:
    state = comment_state(F.col("comment"))
    return (
        governed_tables(catalog_tables)
        .groupBy("catalog_name", "schema_name")
        .agg(
            F.count(F.lit(1)).alias("table_count"),
            F.count_if(state == "MISSING").alias("missing"),
            F.count_if(state == "EMPTY").alias("empty"),
            F.count_if(state == "VAGUE").alias("vague"),
            F.count_if(state == "CANDIDATE").alias("candidate"),
        )
    )


def column_comment_coverage(catalog_columns: DataFrame) -> DataFrame:
    usable = F.col("comment").isNotNull() & (strip_ws(F.col("comment")) != F.lit(""))
    return (
        catalog_columns.groupBy("full_name")
        .agg(F.count(F.lit(1)).alias("column_count"), F.count_if(usable).alias("commented"))
        .withColumn("share", F.col("commented").cast("double") / F.col("column_count").cast("double"))
    )


def _last_governed(actions: DataFrame) -> DataFrame:
    return (
        actions.where(F.col("table_name").isNotNull())
        .groupBy(F.lower(F.col("table_name")).alias("_name_key"))
        .agg(F.max("timestamp").alias("last_action"))
    )


def tables_never_governed(catalog_tables: DataFrame, actions: DataFrame) -> DataFrame:
    """Catalog tables no action record names (names compared ignoring case)."""
    seen = _last_governed(actions).select("_name_key")
    return (
        governed_tables(catalog_tables)
        .join(seen, F.lower(F.col("full_name")) == F.col("_name_key"), "left_anti")
        .select("full_name", "table_type", "comment")
    )


def stale_governance(
    catalog_tables: DataFrame, actions: DataFrame, days: int = 30, as_of: Column | None = None
) -> DataFrame:
    """Catalog tables last governed more than ``days`` days before T (default: latest record), or never."""
    t = as_of if as_of is not None else actions.select(F.max("timestamp")).scalar()
    last = _last_governed(actions)
    joined = governed_tables(catalog_tables).join(
        last, F.lower(F.col("full_name")) == F.col("_name_key"), "left"
    )
    cutoff = F.unix_micros(t) - F.lit(days * UNIT_MICROS["day"])
    return joined.where(
        F.col("last_action").isNull() | (F.unix_micros(F.col("last_action")) < cutoff)
    ).select(
        "full_name",
        "last_action",
        whole_days_between(F.col("last_action"), t).alias("days_since"),
    )


def table_profile(table: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """One row per column: rows, non-null values, approximate distinct values, min and max as text.

    All measures of all columns come from one aggregation pass; the single
    result row is then unfolded into one row per column.
    """
    cols = table.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        # A hash stands for the value, since the sketch takes only some types.
        hashed = F.when(F.col(c).isNotNull(), F.xxhash64(c))
        aggs += [
            F.count(F.col(c)).alias(f"_nn{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, sketch_bits)).alias(f"_nd{i}"),
            F.min(F.col(c)).cast("string").alias(f"_lo{i}"),
            F.max(F.col(c)).cast("string").alias(f"_hi{i}"),
        ]
    one = table.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.col("_rows").alias("row_count"),
                F.col(f"_nn{i}").alias("non_null"),
                F.col(f"_nd{i}").cast("double").alias("distinct_estimate"),
                F.col(f"_lo{i}").alias("min_value"),
                F.col(f"_hi{i}").alias("max_value"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return one.select(F.inline(per_column))


def governance_overview(catalog_tables: DataFrame, decided: DataFrame) -> DataFrame:
    """One dashboard row per governed catalog table: comment state, governance history and open proposals.

    ``decided`` is the action log with decisions applied. The log is reduced to
    one row per table name (matched ignoring case) by partial aggregation before
    it meets the catalog.
    """
    per_table = (
        decided.where(F.col("table_name").isNotNull())
        .groupBy(F.lower(F.col("table_name")).alias("_name_key"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if((F.col("status") == F.lit("GENERATED")) & is_proposal(F.col("sql"))).alias(
                "waiting_proposals"
            ),
            F.max(F.struct("timestamp", "record_id", "status", "evaluation")).alias("_last"),
        )
    )
    tables = governed_tables(catalog_tables).select(
        "full_name", comment_state(F.col("comment")).alias("comment_state"), F.lower("full_name").alias("_name_key")
    )
    return tables.join(per_table, "_name_key", "left").select(
        "full_name",
        "comment_state",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("waiting_proposals"), F.lit(0)).cast("bigint").alias("waiting_proposals"),
        F.col("_last.timestamp").alias("last_governed"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.evaluation").alias("last_evaluation"),
    )
