"""Incremental, exactly-once ingestion of published CSV files into documented bronze tables.

A Structured Streaming file source watches ``<folder>/*.csv`` (files in
sub-folders, such as a publisher's staging folder, are not matched) and hands
each micro-batch of new files to ``foreachBatch``:

1. every line is tagged with its file and an increasing id; the first line of
   each file (the lowest id in the file's first block) is its header;
2. a file whose header, split on commas, trimmed and lower-cased, is not the
   declared column list is refused whole and recorded in a refused-files table;
3. the other lines (header and blank lines excepted) are split by standard CSV
   quoting and converted to the declared types; a value that does not convert
   becomes null, missing trailing fields are null, surplus fields are ignored;
4. the rows are written to ``<table>/batch_<id>/``. A replayed batch (after a
   failure before its commit) overwrites the same folder, so each file lands
   exactly once; the stream's checkpoint remembers which files were processed.

The per-batch file list is bounded by ``maxFilesPerTrigger``, which is what
makes broadcasting it safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewarden.operators.conform import convert
from tablewarden.schemas import BRONZE_TABLE_COMMENTS, ENTITY_SCHEMAS
from tablewarden.session import use_utc
from tablewarden.sources.csv_text import declared_header, is_blank, normalized_header, text_fields

TEXT = T.StringType()
REFUSED_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


@dataclass(frozen=True)
class BronzeTarget:
    """Where one entity's bronze table, its refused-file log and its stream checkpoint live."""

    entity: str
    table_name: str
    table_path: str
    refused_path: str
    checkpoint_path: str

    @staticmethod
    def under(root: str, entity: str, table_name: str | None = None) -> BronzeTarget:
        root = root.rstrip("/")
        return BronzeTarget(
            entity=entity,
            table_name=table_name or f"bronze_{entity}",
            table_path=f"{root}/tables/{entity}",
            refused_path=f"{root}/refused/{entity}",
            checkpoint_path=f"{root}/checkpoints/{entity}",
        )


def ensure_bronze_table(spark: SparkSession, target: BronzeTarget) -> None:
    """Create the catalog table (declared schema, column comments, table comment) if missing."""
    if spark.catalog.tableExists(target.table_name):
        return
    spark.catalog.createTable(
        target.table_name,
        path=target.table_path,
        source="parquet",
        schema=ENTITY_SCHEMAS[target.entity],
        description=BRONZE_TABLE_COMMENTS[target.entity],
        recursiveFileLookup="true",
    )


def parse_lines(lines: DataFrame, entity: str) -> DataFrame:
    """CSV lines (column ``line``) converted to the entity's declared columns, null where not convertible."""
    schema = ENTITY_SCHEMAS[entity]
    fields = lines.select(text_fields(F.col("line"), len(schema.fields)).alias("_f"))
    return fields.select(
        *[
            convert(F.col(f"_f.f{i + 1}"), TEXT, f.dataType).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for i, f in enumerate(schema.fields)
        ]
    )


def split_batch(batch: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """(rows to land, refused files) for one micro-batch of lines with file path and block start."""
    lines = batch.withColumn("_mid", F.monotonically_increasing_id())
    heads = (
        lines.where(F.col("_block") == 0)
        .groupBy("_file")
        .agg(F.min_by("line", "_mid").alias("_header"), F.min("_mid").alias("_head_mid"))
        .withColumn(
            "_ok", F.coalesce(normalized_header(F.col("_header")) == F.lit(declared_header(entity)), F.lit(False))
        )
    )
    accepted = heads.where(F.col("_ok")).select("_file", "_head_mid")
    data = (
        lines.join(F.broadcast(accepted), "_file")
        .where((F.col("_mid") != F.col("_head_mid")) & ~is_blank(F.col("line")))
    )
    refused = heads.where(~F.col("_ok")).select(
        F.col("_file").alias("file_path"), F.col("_header").alias("header")
    )
    return parse_lines(data, entity), refused


def start_ingest(
    spark: SparkSession,
    source_folder: str,
    target: BronzeTarget,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream from ``<source_folder>/*.csv`` into the target's bronze table."""
    use_utc(spark)
    ensure_bronze_table(spark, target)
    source = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(f"{source_folder.rstrip('/')}/*.csv")
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        rows, refused = split_batch(batch, target.entity)
        folder = f"batch_{batch_id:012d}"
        rows.write.mode("overwrite").parquet(f"{target.table_path}/{folder}")
        refused.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{target.refused_path}/{folder}"
        )

    writer = source.writeStream.foreachBatch(land).option("checkpointLocation", target.checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.queryName(f"ingest_{target.entity}_{abs(hash(target.checkpoint_path)) % 10**8}").start()


def ingest_available(spark: SparkSession, source_folder: str, target: BronzeTarget) -> DataFrame:
    """Process every file not yet ingested, wait for it, and return the bronze table."""
    query = start_ingest(spark, source_folder, target, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    spark.catalog.refreshTable(target.table_name)
    return spark.table(target.table_name)


def refused_files(spark: SparkSession, target: BronzeTarget) -> DataFrame:
    """Files refused so far because their header is not the declared one."""
    return (
        spark.read.schema(REFUSED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(target.refused_path)
        if _exists(spark, target.refused_path)
        else spark.createDataFrame([], REFUSED_SCHEMA)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def ingest_many(spark: SparkSession, sources: dict[str, str], targets: dict[str, BronzeTarget]) -> dict[str, DataFrame]:
    """Run the ingestion of several entities at once (one stream each) and return their tables."""
    queries = {entity: start_ingest(spark, sources[entity], targets[entity]) for entity in sources}
    for entity, query in queries.items():
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    out = {}
    for entity in sources:
        spark.catalog.refreshTable(targets[entity].table_name)
        out[entity] = spark.table(targets[entity].table_name)
    return out
