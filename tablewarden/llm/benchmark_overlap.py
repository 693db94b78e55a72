"""Find benchmark items inside documents, exact or slightly changed.

Every place where a document could hold an item gets a window of exactly the item's length, or the
whole document if that is shorter. The weighted similarity of the five-word shingles decides. A
window that is similar enough can't lack more than a fifth of the item's weight, so it has one of
any shingles that weigh more than that together: an equality join on the item's rarest ones finds
every such pair, and items that share common phrases don't meet. Documents are only read, never
shuffled, to find the places. The distance of the 64-bit SimHashes is reported, but decides nothing.

Everything is a DataFrame expression; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.tables import checkpointed, lookup, text_key, texts_of

SHINGLE = 5
SIMILARITY = 0.8


#: A character of a script that puts no spaces between words: Thai and Lao, Burmese, Khmer, Japanese and Chinese.
#: Ranges are searched several times faster than script names.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def plain_words(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for a null text.

    A character of a script without spaces between words is a word of its own.
    """
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def shingles(words: str) -> Column:
    """Hashes of the five-word shingles of an array column, in order; none for fewer words."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE))
    last = f"size({words}) - {SHINGLE}"
    return F.expr(f"if({last} >= 0, transform(sequence(0, greatest({last}, 0)), i -> xxhash64({parts})), array())")


def weighted_shingles(words: str) -> Column:
    """The different shingles of an array column with their weights: the letters and digits they hold."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE))
    return F.expr(
        f"array_distinct(transform(sequence(0, size({words}) - {SHINGLE}), "
        f"i -> struct(xxhash64({parts}) as shingle, length(concat({parts})) as weight)))"
    )


def fingerprint(words: str) -> Column:
    """64-bit SimHash of an array column: each bit is the majority of that bit among the hashes of the words."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(cast(
            aggregate(transform({words}, w -> xxhash64(w)), 0, (n, h) -> n + cast(shiftright(h, b) & 1L as int)) * 2 > size({words})
        as bigint), b))"""
    )


def _similarity(one: str, other: str) -> Column:
    """Weight of the common shingles divided by the weight of all shingles of two arrays."""
    weight = "aggregate({}, 0L, (n, s) -> n + s.weight)"
    return F.expr(f"{weight.format(f'array_intersect({one}, {other})')} / {weight.format(f'array_union({one}, {other})')}")


def telling_shingles(items: DataFrame) -> DataFrame:
    """The rarest shingles of each item, just enough that no similar window lacks all of them: (item, item_size, shingle).

    ``items`` has item, item_size and item_shingles, one row per item.
    """
    parts = items.select("item", "item_size", F.inline("item_shingles"))
    parts = parts.join(parts.groupBy("shingle").agg(F.count("*").alias("items")), "shingle")
    item = Window.partitionBy("item")
    rarer = F.sum("weight").over(item.orderBy("items", "shingle").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("rarer", F.coalesce(rarer, F.lit(0))).withColumn("total", F.sum("weight").over(item))
    # The small addition covers rounding, and can only keep a shingle more.
    return parts.where(F.col("rarer") <= F.col("total") * (1 - SIMILARITY) + 1e-6).select("item", "item_size", "shingle")


def places(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Where an item-sized window may begin: (key, start, item_size), one row per different window.

    ``texts`` has key, words and n, their number; ``items`` has words.
    """
    known = checkpointed(
        items.select(F.size("words").alias("item_size"), F.posexplode(shingles("words")).alias("item_at", "shingle")).distinct()
    )
    found = texts.select("key", "n", F.posexplode(shingles("words")).alias("at", "shingle")).join(lookup(known), "shingle")
    # A window that would reach over an end of the text is moved inside; a text shorter than the item is one window.
    start = F.greatest(F.least(F.col("at") - F.col("item_at"), F.col("n") - F.col("item_size")), F.lit(0))
    return found.select("key", start.alias("start"), "item_size").distinct()


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in the texts of ``docs``: (key, item_id, start, size, distance, similarity).

    ``key`` is the ``text_key`` of a text; equal texts are searched once. ``benchmark`` has item_id and text.
    start and size are in words as ``plain_words`` counts them. An item found several times in a text gives
    its best place. Items and texts of fewer than SHINGLE words, null ones included, match nothing.
    """
    items = checkpointed(
        benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE).distinct()
    )
    texts = docs.select(text_key(F.col("text")).alias("key"), plain_words(F.col("text")).alias("words"))
    starts = places(texts.withColumn("n", F.size("words")), items)
    starts = checkpointed(starts.groupBy("key").agg(F.collect_list(F.struct("start", "item_size")).alias("places")))

    windows = texts_of(docs, starts).join(starts, "key").select("key", plain_words(F.col("text")).alias("words"), F.explode("places").alias("place")).select(
        "key", "place.*", F.slice("words", F.col("place.start") + 1, F.col("place.item_size")).alias("words")
    )
    windows = checkpointed(
        windows.select(
            "key",
            "start",
            "item_size",
            F.size("words").alias("size"),
            weighted_shingles("words").alias("shingles"),
            fingerprint("words").alias("bits"),
        )
    )
    known = checkpointed(
        items.select(
            "item_id",
            text_key(F.array_join("words", " ")).alias("item"),
            F.size("words").alias("item_size"),
            weighted_shingles("words").alias("item_shingles"),
            fingerprint("words").alias("item_bits"),
        )
    )

    telling = checkpointed(telling_shingles(known.drop("item_id").dropDuplicates(["item"])))
    pairs = (
        windows.select("key", "start", "item_size", F.explode("shingles.shingle").alias("shingle"))
        .join(lookup(telling), ["item_size", "shingle"])
        .select("key", "start", "item_size", "item")
        .distinct()
    )
    similar = (
        pairs.join(windows, ["key", "start", "item_size"])
        .join(known.drop("item_size"), "item")
        .withColumn("similarity", _similarity("shingles", "item_shingles"))
        .where(F.col("similarity") >= SIMILARITY)
        .withColumn("distance", F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))))
    )
    best = F.max(F.struct("similarity", -F.col("start"), "start", "size", "distance")).alias("best")
    return similar.groupBy("key", "item_id").agg(best).select(
        "key", "item_id", "best.start", "best.size", "best.distance", "best.similarity"
    )


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, unchanged."""
    found = checkpointed(find_items(docs, benchmark).select(F.col("key").alias("found")).distinct())
    rows = docs.select(F.struct("*").alias("document"), text_key(F.col("text")).alias("key"))
    return rows.join(found, F.col("key") == F.col("found"), "left_anti").select("document.*")
