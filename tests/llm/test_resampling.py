"""Resampling against a plain computation of all features."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tidemart.llm import resampling


def features_of(text, longest):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return len(words), [crc32(" ".join(words[i:i + k]).encode()) % 10000 for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def brute_draw(docs, target, longest):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features_of(text, longest)[1])
    for text in target:
        t.update(features_of(text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for doc_id, text in docs:
        n, found = features_of(text, longest)
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append((n >= 20, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-r[4], r[1]) for r in rows if r[0])
    rank = {i: k for k, (_, i) in enumerate(able[:len(able) // 10], 1)}
    return sorted((*r[1:], rank.get(r[1])) for r in rows)


@pytest.mark.parametrize("longest, dictionary", [(1, 1 << 17), (3, 40)])
def test_draws_equal_a_plain_computation(spark, monkeypatch, longest, dictionary):
    monkeypatch.setattr(resampling, "DICTIONARY_WORDS", dictionary)
    rng = random.Random(5)
    known = ["The", "é", "ÉCOLE", "x1", "\U0001f600", "a", "aa", "a-a", "under_score", *(f"w{k}" for k in range(60))]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(known, k=n))
    docs = [(k, text(rng.randint(1, 60))) for k in range(300)] + [(900, None), (901, ""), (902, "?!"), (903, "long" * 9000 + " a " * 30)]
    target = [text(30).replace("w", "v") for _ in range(5)] + [None]
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, words string, score int")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = sorted((tuple(r) for r in resampling.resample(frame, aim, longest=longest).collect()), key=lambda r: r[0])
    assert got == brute_draw(docs, target, longest) and sum(r[4] is not None for r in got) > 10
    if longest == 1:
        odd = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)] + [(k, None) for k in range(9)], "doc_id long, text string")
        rows = resampling.resample(odd, aim.limit(0), percent=100).collect()
        assert sorted(r.rank for r in rows if r.rank) == [1, 2] and [r.score for r in rows if r.doc_id is None] == [None]
        assert resampling.resample(odd.limit(0), aim).count() == 0


def test_joined_codes_equal_those_of_the_joined_text():
    rng = random.Random(2)
    parts = [(rng.randbytes(rng.randrange(40)), rng.randbytes(rng.choice([0, 1, 7, 300, 70_000]))) for _ in range(50)]
    got = resampling.combine(np.array([crc32(a) for a, _ in parts], np.uint32), np.array([crc32(b) for _, b in parts], np.uint32),
                             np.array([len(b) for _, b in parts]))
    assert got.tolist() == [crc32(a + b) for a, b in parts]
