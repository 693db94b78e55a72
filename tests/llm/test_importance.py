"""Importance resampling against a plain Python version, on small invented texts with odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tablewarden.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

TEXTS = [f"Document {i} tells of topic{i % 5} and of nothing else, " * (i % 7) + f"then ends with word{i}" for i in range(60)]
TEXTS += [TEXTS[3], TEXTS[3], None, "", " .,- ", "NUL\0inside\0words", "Élan ÉCOLE naïve 漢字 ǅ " * 8, "x" * 100_000, "lone " * 30]
TARGET = ["topic3 and nothing else then ends", "topic3 and of", None, "", "école naïve"]


def features(text):
    found = WORD.findall((text or "").translate(SMALL))
    return found + [f"{a} {b}" for a, b in zip(found, found[1:])], len(found)


def drawn_in_python(rows, target, percent, seed):
    buckets = {i: [crc32(f.encode()) % importance.BUCKETS for f in features(text)[0]] for i, text in rows}
    corpus = Counter(b for found in buckets.values() for b in found)
    wanted = Counter(crc32(f.encode()) % importance.BUCKETS for text in target for f in features(text)[0])
    sizes = corpus.total() + importance.BUCKETS, wanted.total() + importance.BUCKETS

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1])))

    weights = {i: sum(map(gain, found)) // len(found) if found else 0 for i, found in buckets.items()}
    shares = {i: (int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32 for i in weights}
    scores = {i: w + math.floor(-1000 * math.log(-math.log(shares[i]))) for i, w in weights.items()}
    able = sorted((i for i, text in rows if features(text)[1] >= importance.LEAST_WORDS), key=lambda i: (-scores[i], i))
    ranks = {i: k + 1 for k, i in enumerate(able[: len(able) * percent // 100])}
    return {i: (len(buckets[i]), weights[i], scores[i], ranks.get(i)) for i in weights}


@pytest.mark.parametrize("target", [TARGET, []])
def test_draws_as_in_plain_python(spark, target):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, weight string").repartition(5)
    got = importance.draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, seed=3)
    found = {r.document.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()}
    assert found == drawn_in_python(rows, target, 40, 3)


def test_documents_like_the_target_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(i, f"topic{i % 5} " * 30) for i in range(500)], "doc_id long, text string")
    got = importance.draw_like(docs, spark.createDataFrame([("topic3 " * 20_000,)], "text string"), percent=20, seed=1)
    drawn = [r.document.doc_id for r in got.where("rank is not null").select("document").collect()]
    assert len(drawn) == 100 and sum(i % 5 == 3 for i in drawn) > 60


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_like(none, none, percent=25, seed=7).count() == 0
