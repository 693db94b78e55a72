"""Passages that repeat across documents, found with a sparse suffix array.

A suffix is a text from one of its words on. Of all suffixes only those are kept that begin at a
minimiser: the window of PREFIX words with the least hash among its neighbours. The choice
depends on the words alone, so every repeated passage of PASSAGE words keeps the same suffix in all
its copies. The kept suffixes are sorted by their first words; those that agree in them are compared,
and each match is extended to the left and right as far as an earlier row has the same PASSAGE words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.tables import checkpointed, stored
from tablewarden.llm.words import mixed, slices, split_words, string_hashes, windows

PASSAGE = 50
PREFIX = 25

#: Neighbouring windows of which the least is kept; any PASSAGE words hold that many.
AMONG = PASSAGE - PREFIX + 1

#: Suffixes with equal first words that are compared in one task; larger groups are compared in parts.
GROUP = 1_000


def minimisers(keys: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Positions of windows that have the least hash among some AMONG neighbours in the same text."""
    if len(keys) == 0:
        return np.empty(0, np.int64)
    text_of = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    least = keys.copy()
    reach = 1
    while reach < AMONG:  # least[i] covers windows i to i + reach - 1
        step = min(reach, AMONG - reach)
        least[:-step] = np.minimum(least[:-step], least[step:]) if step < len(least) else least[:-step]
        reach += step
    whole = np.flatnonzero(text_of[: len(keys) - AMONG + 1] == text_of[AMONG - 1 :]) if len(keys) >= AMONG else []
    if not len(whole):
        return np.empty(0, np.int64)
    # A window is kept if the least of some run of AMONG windows around it equals its own hash.
    most = np.zeros(len(keys), np.uint64)
    most[whole] = least[whole]
    reach = 1
    while reach < AMONG:  # most[i] covers runs that start at i - reach + 1 to i
        step = min(reach, AMONG - reach)
        most[step:] = np.maximum(most[step:], most[:-step].copy())
        reach += step
    return np.flatnonzero(most == keys)


def _runs(kept: np.ndarray, keys: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last suffixes of runs that repeat every few words, such as one word over and over.

    Suffixes of a run have the same PASSAGE words around them, so one stands for all. Most runs have one suffix.
    """
    text = np.searchsorted(edges, kept, "right") - 1
    before, after = kept - PREFIX, kept + PREFIX
    inside = (before >= edges[text]) & (after < edges[text + 1])
    around = mixed(mixed(keys[np.where(inside, before, 0)]) + keys[kept]) + keys[np.where(inside, after, 0)]
    around = np.where(inside, around, mixed(kept))
    order = np.lexsort((kept, around, text))
    kept, around, text = kept[order], around[order], text[order]
    follows = (np.diff(kept) < AMONG) & (around[1:] == around[:-1]) & (text[1:] == text[:-1])
    return kept[np.concatenate([[True], ~follows])], kept[np.concatenate([~follows, [True]])]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept suffixes: hash of the first words, row, place of the suffix and of the last one of its run."""
    for batch in slices(batches):
        found = split_words(batch.column("text"))
        keys, edges = windows(string_hashes(found.words), found.starts, PREFIX)
        kept = minimisers(keys, edges)
        if len(kept):
            first, last = _runs(kept, keys, edges)
            text = np.searchsorted(edges, first, "right") - 1
            places = [pa.array((at - edges[text]).astype(np.int32)) for at in (first, last)]
            columns = [pa.array(keys[first].view(np.int64)), batch.column("row").take(pa.array(text)), *places]
            yield pa.RecordBatch.from_arrays(columns, ["key", "row", "at", "last"])


def _passages_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hashes of the AMONG windows of PASSAGE words around each suffix (0: outside the text), and its group.

    Suffixes with equal first words form a group. If there are more than GROUP, their rows are dealt
    into several groups, and ``divided`` is true.
    """
    for batch in slices(batches):
        found = split_words(batch.column("text"))
        passages, edges = windows(string_hashes(found.words), found.starts, PASSAGE)
        lists = batch.column("suffixes")
        text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        flat = lists.flatten()
        key, at, last, n = (flat.field(name).to_numpy() for name in ("key", "at", "last", "n"))
        row = batch.column("row").to_numpy()[text]
        starts = at[:, None] - np.arange(AMONG)
        inside = (starts >= 0) & (starts < np.diff(edges)[text][:, None])
        around = np.where(inside, passages[np.where(inside, edges[text][:, None] + starts, 0)], np.uint64(0))
        parts = -(-n // GROUP)
        group = mixed(mixed(key) + mixed(row) % parts.astype(np.uint64)).view(np.int64)
        offsets = pa.py_buffer(np.arange(len(at) + 1, dtype=np.int32) * AMONG * 8)
        around = pa.Array.from_buffers(pa.binary(), len(at), [None, offsets, pa.py_buffer(np.ascontiguousarray(around))])
        columns = [pa.array(group), pa.array(parts > 1), pa.array(row), pa.array(at), pa.array(last), around]
        yield pa.RecordBatch.from_arrays(columns, ["group", "divided", "row", "at", "last", "around"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut batches that are sorted by group only between groups."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if waiting and waiting[-1].column("group")[-1] != batch.column("group")[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        changes = np.flatnonzero(np.diff(batch.column("group").to_numpy()))
        if len(changes):
            end = int(changes[-1]) + 1
            yield pa.Table.from_batches([*waiting, batch.slice(0, end)])
            waiting, batch = [], batch.slice(end)
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans around suffixes of which an earlier row of the group has every PASSAGE words.

    Of divided groups also each passage that no earlier row of its part has, with its hash as ``passage``.
    """
    for table in _whole_groups(batches):
        group, divided, row, at, last = (table[name].to_numpy() for name in ("group", "divided", "row", "at", "last"))
        around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint64).reshape(-1, AMONG)
        suffix, shift = np.nonzero(around)
        # Rows are sorted within a group, so the first place of a passage is in the earliest row that has it.
        _, first, which = np.unique(around[suffix, shift] + group.view(np.uint64)[suffix], return_index=True, return_inverse=True)
        earliest = row[suffix[first[which]]]
        again = earliest < row[suffix]

        # Shifts ascend within a suffix: the first repeated passage ends last, and the last one starts first.
        s, b, e = suffix[again], shift[again], earliest[again]
        new = np.diff(s, prepend=-1) != 0
        final = np.diff(s, append=-1) != 0
        spans = [row[s[new]], at[s[new]] - b[final], last[s[new]] - b[new] + PASSAGE, e[new], np.zeros(new.sum(), np.int64)]
        alone = ~again & divided[suffix]
        s, b = suffix[alone], shift[alone]
        singles = [row[s], at[s] - b, last[s] - b + PASSAGE, row[s], around[s, b].view(np.int64)]
        row_, start, end, earlier, passage = (np.concatenate(both) for both in zip(spans, singles))
        columns = [row_, start.astype(np.int32), end.astype(np.int32), earlier, passage]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "end", "earlier", "passage"])


def repeated_spans(numbered: DataFrame) -> DataFrame:
    """Word spans [start, end) that repeat a passage of an earlier row: (row, start, end, earlier).

    ``numbered`` is a written table with row (unique) and text. Spans of a row don't touch each other;
    ``earlier`` is a row that has the passage, or part of it, too. Every passage of at least PASSAGE words
    stays unmarked in the first row that has it, and is marked wherever a later row has it. Repeats inside
    one text alone aren't reported.
    """
    suffixes = stored(numbered.select("row", "text").mapInArrow(_suffixes, "key bigint, row bigint, at int, last int"), "suffixes")
    frequent = suffixes.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    repeated = suffixes.join(frequent, "key").groupBy("row").agg(F.collect_list(F.struct("key", "at", "last", "n")).alias("suffixes"))
    around = numbered.select("row", "text").join(repeated, "row")
    around = around.mapInArrow(_passages_around, "group bigint, divided boolean, row bigint, at int, last int, around binary")
    in_groups = around.repartition("group").sortWithinPartitions("group", "row")
    compared = stored(in_groups.mapInArrow(_compare, "row bigint, start int, end int, earlier bigint, passage bigint"), "repeats")

    # Passages that are new in their part of a divided group may still repeat one of another part.
    single = compared.where("passage != 0").drop("earlier")
    # Few do; with those written first, Spark knows their size and can leave the others out before a shuffle.
    firsts = single.groupBy("passage").agg(F.min("row").alias("earlier"), F.max("row").alias("latest")).where("earlier < latest")
    across = single.join(stored(firsts.drop("latest"), "passages-across"), "passage").where("earlier < row")
    columns = ["row", "start", "end", "earlier"]
    spans = compared.where("passage = 0").select(columns).union(across.select(columns))

    # Join spans that touch: a new one begins where no earlier span of the row reaches.
    order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    return (
        spans.withColumn("begins", begins)
        .withColumn("span", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("earlier").alias("earlier"))
        .drop("span")
    )


def numbered_rows(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Write (row, text, document) with a number for each row, so that equal rows can be told apart."""
    document = F.struct(*(carry or [c for c in docs.columns if c != "text"])).alias("document")
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), "text", document), "numbered")


def find_repeats(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Every repeated passage of ``docs`` but its first copy: document, start, end (words), earlier (document).

    Null, empty and short texts have none; of equal rows all but the first are wholly repeated.
    """
    numbered = numbered_rows(docs, carry)
    spans = checkpointed(repeated_spans(numbered))
    names = numbered.select("row", "document")
    return spans.join(names, "row").join(
        names.select(F.col("row").alias("earlier"), F.col("document").alias("earlier_document")), "earlier"
    ).select("document", "start", "end", "earlier_document")


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Cut word spans out of texts; what stays keeps its white space."""
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        if text and cuts:
            found = split_words(pa.array([text])).words.to_pylist()
            places, at = [], 0
            for word in found:
                at = text.index(word, at)
                places.append(at)
                at += len(word)
            places.append(len(text))
            kept, at = [], 0
            for cut in sorted(cuts, key=lambda c: c["start"]):
                kept.append(text[at : places[cut["start"]]])
                at = places[cut["end"]]
            text = "".join([*kept, text[at:]])
        out.append(text)
    return pa.array(out, pa.string())


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Cut every repeated passage out of all documents but the first that has it, with the columns of ``docs``.

    A column n_chars, if there is one, follows the new text. Documents of which no word stays are
    dropped; all others stay, and texts without repeats don't change.
    """
    numbered = numbered_rows(docs)
    cuts = repeated_spans(numbered).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    rows = numbered.join(checkpointed(cuts), "row", "left")
    cut = F.arrow_udf(_without_spans, docs.schema["text"].dataType)
    rows = rows.withColumn("left", F.when(F.col("cuts").isNull(), F.col("text")).otherwise(cut("text", "cuts")))
    rows = rows.where("cuts is null or left rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    columns = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("cuts").isNull(), F.col("document.n_chars")).otherwise(F.length("left").cast(kind))
    return rows.select(*[columns.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])
