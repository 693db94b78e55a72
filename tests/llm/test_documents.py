"""Operators on documents against plain Python versions, on small invented texts with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tablewarden.llm import (
    benchmark_overlap,
    language_model,
    packing,
    quality_model,
    quality_rules,
    repeated_passages,
    sharding,
    similar_texts,
    tables,
    tokens,
    toxicity,
)
from tablewarden.llm.queries import word_encoder
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    """Made-up words; texts of different seeds share no five words in a row."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def changed(text: str, *places: int) -> str:
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


LONG, SHARED, ITEM = prose(1, 300), prose(2, 60), prose(3, 30)

#: Odd rows: null and empty texts, null and repeated ids, equal rows, near copies, a very long text.
TEXTS = [
    (1, LONG),
    (2, LONG),
    (2, LONG),
    (3, changed(LONG, 50)),
    (4, changed(LONG, 120, 250)),
    (5, f"{prose(5, 40)} {SHARED} {prose(6, 35)}"),
    (6, f"{prose(7, 90)}\n{SHARED} {prose(8, 20)}"),
    (7, f"{prose(9, 70)} {ITEM.upper()}. {prose(10, 70)}"),
    (8, f"{prose(11, 30)} {changed(ITEM, 29)} {prose(12, 30)}"),
    (9, "word " * 50),
    (10, f"{prose(13, 40)}\nsame line\nsame line\n \n \n### $$$ |"),
    (11, "one two three"),
    (12, " \t\n"),
    (13, ""),
    (14, None),
    (None, prose(14, 60)),
    (15, prose(15, 20_000)),
    (16, "ünï çödé ßtraße 漢字 " * 3 + prose(16, 20)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Besides the columns of documents, some with names that operators use themselves."""
    rows = [(i, t, None if i == 5 else "en", f"s{k % 3}" if k % 5 else None, len(t or ""), k, "x") for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, key int, n_words string")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, ITEM), (2, prose(99, 25)), (3, None), (4, "too short"), (1, ITEM)], "item_id long, text string")


def words(text):
    return WORD.findall(text or "")


def test_quality_rule_counts(docs):
    got = quality_rules.judge(docs, carry=["doc_id", "text"]).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        text = row.document.text or ""
        found = words(text)
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        assert row.n_words == len(found)
        assert row.word_chars == sum(map(len, found))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
        assert not (row.base_failed and row.kept)


def test_quality_rules_follow_each_source(spark):
    """Symbols are usual in one source and odd in the other."""
    rows = [(i, prose(i, 50).replace(" ", "# " if i % 2 else " "), "en", f"s{i % 2}") for i in range(300)]
    rows += [(i, prose(i, 50).replace(" ", "# "), "en", source) for i, source in ((1000, "s0"), (1001, "s1"))]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {row.doc_id for row in judged.where("kept").select("document.doc_id").collect()}
    assert kept == {*range(300), 1001}


def test_similar_texts_match_all_pairs(docs):
    sets = {}
    for _, text in TEXTS:
        found = words(text)
        sets[text or ""] = {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, bool(found)))}
    linked = {
        a: {b for b, y in sets.items() if a != b and x and y and len(x & y) >= 0.8 * len(x | y)} for a, x in sets.items()
    }
    got = similar_texts.join_similar(docs, carry=["text"]).collect()
    assert len(got) == len(TEXTS)
    classes = {row.document.text or "": row.class_key for row in got}
    for row in got:
        assert row.n_links == len(linked[row.document.text or ""])
    for text, others in linked.items():
        assert all(classes[other] == classes[text] for other in others)
    assert len(set(classes.values())) == len(sets) - 2  # LONG and its two near copies are one class


def test_blocks_of_a_large_class_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 3)
    rows = [(i, changed(LONG, 10 * i)) for i in range(12)] + [(20, prose(20, 80))]
    got = similar_texts.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), carry=["doc_id"]).collect()
    assert {row.document.doc_id: row.n_links for row in got} == {**{i: 11 for i in range(12)}, 20: 0}
    assert len({row.class_key for row in got}) == 2


def unspaced(seed: int, length: int) -> str:
    """Made-up text of Chinese characters, without spaces."""
    draw = random.Random(seed)
    return "".join(chr(draw.randrange(0x4E00, 0x9F00)) for _ in range(length))


def test_texts_without_spaces(spark):
    text, item = unspaced(1, 300), unspaced(2, 40)
    rows = [(1, text), (2, f"{text[:100]}字{text[101:]}"), (3, unspaced(3, 300)), (4, f"{unspaced(4, 90)}{item}{unspaced(5, 90)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    joined = similar_texts.join_similar(docs, carry=["doc_id"]).collect()
    assert {row.document.doc_id: row.n_links for row in joined} == {1: 1, 2: 1, 3: 0, 4: 0}
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(row.doc_id for row in benchmark_overlap.without_items(docs, benchmark).collect()) == [1, 2, 3]


@pytest.mark.parametrize("limit", [0, 10**6])
def test_wanted_texts_come_once(spark, monkeypatch, limit):
    monkeypatch.setattr(tables, "LOOKUP_BYTES", limit)
    docs = spark.createDataFrame([("a",), ("b",), ("a",), (None,), ("c",)], "text string")
    wanted = docs.where("text is null or text = 'a'").select(tables.text_key(docs.text).alias("key"))
    found = tables.texts_of(docs, wanted).collect()
    assert sorted((row.text or "") for row in found) == ["", "a"]


def test_temporary_tables_are_removed(spark):
    with tables.temporary_tables(spark) as folders:
        tables.stored(spark.range(3), "gone")
        kept = tables.stored(spark.range(4), "kept")
        gone, _ = folders[0], folders.pop()
    assert kept.count() == 4 and not os.path.exists(gone)


def repeated_words(texts):
    """Places of the words of each text that lie in 50 words of an earlier text, by comparing all windows."""
    first, places = {}, []
    for k, text in enumerate(texts):
        found = words(text)
        starts = [i for i in range(len(found) - 49) if first.setdefault(tuple(found[i : i + 50]), k) != k]
        places.append({i + d for i in starts for d in range(50)})
    return places


def marked_words(found, rows):
    marked = [set() for _ in range(rows)]
    for row in found.collect():
        assert row.earlier_document.key < row.document.key
        marked[row.document.key] |= set(range(row.start, row.end))
    return marked


def test_repeated_passages_match_all_windows(docs):
    assert marked_words(repeated_passages.find_repeats(docs, carry=["key"]), len(TEXTS)) == repeated_words([t for _, t in TEXTS])


@pytest.mark.parametrize("group", [3, 1000])
def test_every_repeat_among_mixed_surroundings_is_found(spark, monkeypatch, group):
    """Texts share a middle part, but differently long parts before and after it; some repeat inside themselves."""
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    before, middle, after = words(prose(21, 40)), words(prose(22, 30)), words(prose(23, 40))
    draw = random.Random(5)
    texts = []
    for k in range(40):
        left, right = draw.randrange(41), draw.randrange(41)
        passage = " ".join(before[40 - left :] + middle + after[:right])
        texts.append(" ".join([prose(100 + k, 20), passage, prose(200 + k, 10), passage if k % 3 == 0 else "", "so " * (k * 7)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").coalesce(1)
    assert marked_words(repeated_passages.find_repeats(docs, carry=["key"]), len(texts)) == repeated_words(texts)


def test_dropping_repeats_keeps_the_rest(docs):
    left = {row.key: row for row in repeated_passages.drop_repeats(docs).collect()}
    assert list(docs.columns) == list(left[0].asDict())
    assert left[5].text == TEXTS[5][1] and left[6].text == f"{prose(7, 90)}\n{prose(8, 20)}"
    assert left[6].n_chars == len(left[6].text)
    assert 1 not in left and 2 not in left  # whole copies
    assert all(left[k].text == TEXTS[k][1] for k in range(7, len(TEXTS)))


def test_frequent_passage_is_kept_once(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP", 4)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(30)) + f" {SHARED}") for i in range(30)]
    found = repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), carry=["doc_id"])
    spans = sorted((row.document.doc_id, row.start, row.end) for row in found.collect())
    assert spans == [(i, 30, 90) for i in range(1, 30)]


def test_benchmark_items(docs, benchmark):
    found = {(row.item_id, row.size, round(row.similarity, 2) == 1) for row in benchmark_overlap.find_items(docs, benchmark).collect()}
    assert found == {(1, 30, True), (1, 30, False)}
    kept = benchmark_overlap.without_items(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(row.key for row in kept.collect()) == [k for k in range(len(TEXTS)) if TEXTS[k][0] not in (7, 8)]


def test_documents_shorter_than_the_item_are_found(spark, benchmark):
    found = words(ITEM)
    rows = [(1, " ".join(found[:-1])), (2, " ".join(found[1:])), (3, " ".join(found[:-2])), (4, " ".join(found[:15]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(row.size for row in benchmark_overlap.find_items(docs, benchmark).collect()) == [28, 29, 29]
    assert [row.doc_id for row in benchmark_overlap.without_items(docs, benchmark).collect()] == [4]


def test_every_similar_quotation_is_found(spark):
    """Items whose last words differ in the document, compared with the similarity in plain Python."""

    def weights(text):
        found = words(text)
        return {tuple(found[i : i + 5]): len("".join(found[i : i + 5])) for i in range(len(found) - 4)}

    items = {i: prose(1000 + i, 70) for i in range(200)}
    quoted = {i: " ".join([*words(item)[:-6], prose(2000 + i, 6)]) for i, item in items.items()}
    similar = set()
    for i, item in items.items():
        one, other = weights(item), weights(quoted[i])
        if sum(one[s] for s in one.keys() & other) >= 0.8 * sum((one | other).values()):
            similar.add(i)
    docs = spark.createDataFrame([(f"{prose(3000 + i, 20)} {text} {prose(4000 + i, 20)}",) for i, text in quoted.items()], "text string")
    found = benchmark_overlap.find_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert len(similar) > 100 and {row.item_id for row in found.collect()} == similar


def test_packing_is_an_exact_round_trip(docs):
    pieces = packing.pack(docs.select("text", "source", docs.key.alias("doc_id")), word_encoder).toPandas()
    tokenizer = word_encoder().tokenizer
    for k, own in pieces.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(TEXTS[k][1] or "", add_special_tokens=False).ids, 1], "<u4")
        own = own.sort_values("start")
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() == len(ids)
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == c for s, n, c in zip(own.start, own.length, own.ids_crc32))
    assert pieces.doc_id.nunique() == len(TEXTS)
    by_window = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (by_window.cumsum() - pieces.length == pieces.offset).all()
    assert (by_window.sum().iloc[:-1] == packing.WINDOW).all()


@pytest.mark.parametrize("weights", [None, [3, 1, 0, 2]])
def test_mixture_carries_deficits(weights):
    totals = [50_000, 9_000 if weights else 3, 20_001, 7_777]
    mixture = packing.Mixture(totals, weights)
    taken = mixture.taken(np.arange(0, sum(totals) + packing.WINDOW, 97, dtype=object))
    assert (np.diff(taken, axis=0) >= 0).all() and (taken[-1] == totals).all()
    assert (taken.sum(1) == np.minimum(np.arange(len(taken)) * 97, sum(totals))).all()
    share = np.array(weights or totals) / sum(weights or totals)
    early = taken[:120]  # before any queue runs dry
    assert np.abs(early - early.sum(1)[:, None] * share).max() <= 4


@pytest.mark.parametrize("weights", [None, {"s99": 3.0, "s7": 1.0}])
def test_every_source_has_its_share_of_each_window(spark, weights):
    rows = [(i, f"s{i % 100}", prose(i, 200)) for i in range(400)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, source string, text string"), word_encoder, weights).toPandas()
    totals = pieces.groupby("source").length.sum()
    assert len(totals) == 100 and pieces.groupby("doc_id").length.sum().sum() == totals.sum()
    share = totals / totals.sum() if weights is None else totals * 0 + [weights.get(s, 0) / 4 for s in totals.index]
    windows = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    full = windows.iloc[:-1] if weights is None else windows.iloc[:1]  # with weights, until s99 runs dry
    assert (full.sum(axis=1) == packing.WINDOW).all()
    assert (full - packing.WINDOW * share).abs().max().max() <= 4


def test_shards_are_even_and_gapless(spark, docs):
    placed = sharding.shard_documents(docs, shards=4, carry=["key"]).toPandas()
    assert len(placed) == len(TEXTS)
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    for document, size, crc in zip(placed.document, placed["size"], placed.text_crc32):
        text = (TEXTS[document["key"]][1] or "").encode()
        assert (size, crc) == (len(text) + 1, zlib.crc32(text))
    many = spark.createDataFrame([(prose(i % 40, 20 + i % 9),) for i in range(3000)], "text string")
    sizes = sharding.shard_documents(many, shards=8).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 400


def test_words_of_letters_that_normalising_divides():
    """Every such letter alone, inside a word and before a full stop, beside ordinary letters and marks."""
    letters = [c for c in map(chr, range(0x20000)) if c.isalpha() and len(unicodedata.normalize("NFC", c.lower())) > 1]
    assert len(letters) >= 60
    texts = [text for c in [*letters, "é", "e\u0301", "ß"] for text in (c, f"ab{c}ab {c}.", f"{c}stanbul a{c}, {c}{c}")]
    encoder = word_encoder()
    ids, starts = encoder.encode(pa.array(texts), end=1)
    for text, start, end in zip(texts, starts, starts[1:]):
        assert ids[start:end].tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_words_are_encoded_once(monkeypatch):
    """The encoder keeps the ids of words between batches and starts anew when they take too much room."""
    encoder, encoded = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    encode_words = encoder.words
    monkeypatch.setattr(encoder, "words", lambda words: encoded.extend(words.to_pylist()) or encode_words(words))
    batches = [["one two, one", None, ""], ["Two two, three"], ["three two, one"], []]

    def encode_all():
        for texts in batches:
            ids, starts = encoder.encode(pa.array(texts, pa.string()), end=1)
            for text, start, end in zip(texts, starts, starts[1:]):
                assert ids[start:end].tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]

    encode_all()
    assert sorted(encoded) == ["Two", "one", "three", "two,"]
    monkeypatch.setattr(tokens, "_KNOWN_BYTES", 0)
    encode_all()
    assert len(encoder.known) <= 3


def test_language_model_splits_a_text_once_to_score_it(monkeypatch):
    texts = pa.table({"block": pa.array([0, 0]), "document": ["a", "b"], "text": [prose(1, 50), prose(1, 60)]})
    sums = language_model._add_up(language_model._list_grams(1)(texts))
    split, split_words = [], language_model.split_words
    monkeypatch.setattr(language_model, "split_words", lambda texts: split.extend(texts.to_pylist()) or split_words(texts))
    assert language_model._score_block(texts, sums)["n_words"].to_pylist() == [50, 60]
    assert split == texts["text"].to_pylist()


def test_language_model_in_many_blocks(spark, monkeypatch):
    """Scores don't depend on how the texts are divided."""
    docs = spark.createDataFrame([(i, prose(i % 50, 40 + i)) for i in range(200)], "key long, text string").repartition(3)
    whole = {row.document.key: row.log_score for row in language_model.score_documents(docs, carry=["key"]).collect()}
    monkeypatch.setattr(language_model, "RANGE_BYTES", 5_000)
    parted = {row.document.key: row.log_score for row in language_model.score_documents(docs.repartition(20), carry=["key"]).collect()}
    assert len(parted) == 200 and parted == pytest.approx(whole)
    assert not [table.name for table in spark.catalog.listTables() if table.name.startswith("language_model")]


def test_language_model_matches_plain_counts(docs):
    texts = [[w.lower() for w in words(text)] for _, text in TEXTS]
    singles, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:]))
    total = sum(singles.values())

    def score(before, word):
        seen = pairs[before, word]
        return math.log(seen / singles[before] if seen >= 2 else 0.4 * singles[word] / total)

    for row in language_model.score_documents(docs, carry=["key"]).collect():
        text = texts[row.document.key]
        assert row.n_words == len(text)
        assert row.log_score == pytest.approx(sum(map(score, [None, *text], text)), abs=1e-6)


@pytest.mark.parametrize("module, label, score", [(quality_model, "quality", "score_quality"), (toxicity, "toxic", "score_toxicity")])
def test_learned_scores_on_held_out_documents(spark, module, label, score):
    tables = [spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels")]
    scored = getattr(module, score)(*tables).toPandas().merge(tables[1].toPandas(), on="doc_id")
    held_out = scored[[zlib.crc32(str(i).encode()) % module.FOLDS == module.HELD_OUT for i in scored.doc_id]]
    right = held_out.predicted == held_out[label]
    assert right[held_out[label] == 0].mean() > 0.95 and right[held_out[label] == 1].mean() > 0.8


def test_learned_scores_of_odd_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    one_kind = spark.createDataFrame([(1, 1, 0), (3, 1, 0), (3, 1, 0), (4, 1, 0), (None, 0, 1)], none.schema)
    for labels, good, toxic in ((none, 0.5, 0.5), (one_kind, 1.0, 0.0)):
        assert [round(row.score, 3) for row in quality_model.score_quality(docs, labels).collect()] == [good] * len(TEXTS)
        assert [round(row.score, 3) for row in toxicity.score_toxicity(docs, labels).collect()] == [toxic] * len(TEXTS)


def test_pipeline_on_odd_and_empty_tables(spark, docs, benchmark, scratch_dir):
    benchmark.write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {row.doc_id for row in pieces.select("doc_id").distinct().collect()} >= {5, 6, 15, None}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs.limit(0), scratch_dir)
        assert result.count() == 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
    empty = docs.limit(0)
    assert sharding.shard_documents(empty).count() == language_model.score_documents(empty).count() == 0
