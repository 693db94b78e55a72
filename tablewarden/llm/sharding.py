"""Deal documents into shards of nearly equal size, in a fixed order of their keys.

A document's key begins with a hash of its text and ends with a hash of its row, so equal
texts lie next to each other and yet no key is frequent. Keys sampled in proportion to size
give splitters that cut the documents into ranges of about equal bytes; ranges that turn out
overfull are subdivided. Running sums inside the ranges, and over the short table of ranges,
then place each document at its exact byte and row position, which decides shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.tables import checkpointed, stored, with_lookup

RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 32

#: A range with more documents, or with twice its share of bytes, is subdivided.
RANGE_ROWS = 1_000_000

_TIE_BITS = 24


def splitters(keyed: DataFrame, ranges: int, total: int) -> list[int]:
    """Keys that cut the documents into ranges of about equal bytes, from a size-weighted sample.

    A document is drawn with a chance in proportion to its size; the sample has about
    SAMPLES_PER_RANGE keys per range, whatever the number of documents.
    """
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    draw = F.pmod(F.xxhash64("key", "row"), F.lit(1 << 30)) / F.lit(1 << 30)
    cuts = [i / ranges for i in range(1, ranges)]
    found = keyed.where(draw < chance).agg(F.percentile("key", F.array(*[F.lit(c) for c in cuts])).alias("at")).first().at
    return sorted({int(x) for x in found or []})


def shard_documents(docs: DataFrame, shards: int = 16, carry: list[str] | None = None) -> DataFrame:
    """Deal all documents into shards 0 to ``shards`` - 1 with nearly equal bytes.

    Needs the column text. Returns ``document`` (the whole input row, or its ``carry`` columns), size
    (UTF-8 bytes of the text plus 1), text_crc32, shard, and slot (0, 1, ... without gaps inside a
    shard). Shards differ by about one document. Null and empty texts have size 1. Equal texts
    share a shard unless its border falls among them; equal rows get slots of their own.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(
        F.struct(*(carry or ["*"])).alias("document"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    )
    tie = F.shiftrightunsigned(F.xxhash64("row"), 64 - _TIE_BITS)
    key = F.shiftleft(F.shiftright("text_hash", _TIE_BITS), _TIE_BITS).bitwiseOR(tie)
    keyed = stored(keyed.withColumn("key", key).drop("text_hash"), "sharding")

    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    cuts = F.array(*[F.lit(x) for x in splitters(keyed, ranges, total)]).cast("array<bigint>")
    ranged = keyed.withColumn("range", F.size(F.filter(cuts, lambda cut: cut <= F.col("key"))))

    fill = ranged.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
    )
    parts = F.greatest(F.ceil(F.col("n") / RANGE_ROWS), F.floor(F.col("bytes") * ranges / F.lit(2.0 * max(total, 1))), F.lit(1))
    fill = checkpointed(fill.select("range", parts.alias("parts"), "low", (F.col("high").cast("double") - F.col("low") + 1).alias("width")))
    part = F.floor((F.col("key").cast("double") - F.col("low")) / F.col("width") * F.col("parts"))
    ranged = with_lookup(ranged, fill, ["range"], "inner").withColumn("part", part).drop("parts", "low", "width")

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    starts = checkpointed(
        starts.select(
            "range",
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_row"),
        )
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "row")
    placed = with_lookup(
        ranged.withColumn("byte", F.sum("size").over(inside) - F.col("size")).withColumn("at", F.row_number().over(inside) - 1),
        starts,
        ["range", "part"],
    )
    middle = F.col("first_byte") + F.col("byte") + F.col("size") / 2
    placed = checkpointed(
        placed.select(
            "document",
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("first_row") + F.col("at")).alias("position"),
        )
    )
    first = checkpointed(placed.groupBy("shard").agg(F.min("position").alias("first")))
    return with_lookup(placed, first, ["shard"]).select(
        "document", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
