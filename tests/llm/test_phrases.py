"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from tidemart.llm import phrases


def brute_collocations(rows, least, reported):
    found, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if a >= least}
        inner = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if a >= often[p[i:i + k]]}
        best = []
        for p, a in often.items():
            if len(p) > 1 and p not in inner:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:reported], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n[lang], -score


def test_slices_hold_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 10)
    texts = [["a" * 4, "b" * 4, "c" * 4, "d" * 40, "", "e"], [], ["f" * 9, "g", "h"]]
    batches = [pa.RecordBatch.from_arrays([pa.array(t, pa.string())], names=["text"]) for t in texts]
    got = [b.column(0).to_pylist() for b in phrases._slices(iter(batches), 0)]
    assert [x for b in got for x in b] == [x for t in texts for x in t]
    assert all(len(b) == 1 or len("".join(b)) <= 10 for b in got) and len(got) == 5


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 3)
    rng = random.Random(1)
    known = ["New", "york", "É", "école", "a-b", "x y", "\U0001f600", *"abcdefgh"]
    passage = " ".join(rng.choices(known, k=40))
    rows = [(rng.choice([" ", ", ", "\t ", "\n"]).join(" ".join(rng.choices(known, k=rng.randint(1, 9))) for _ in range(12)),
             rng.choice(["en", "fr", None])) for _ in range(60)]
    rows += [(passage, "en")] * 15 + [(f"Q {passage}", "fr")] * 9
    rows += [(None, "en"), ("", "fr"), (" .. \t\n", None), ("same " * 3000, "en"), ("one", "de")]
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, phrase string")
    got = sorted(map(tuple, phrases.collocations(docs, least=6, reported=150).collect()))
    want = sorted(brute_collocations(rows, 6, 150))
    assert len(want) > 200 and got == want
    assert phrases.collocations(docs.limit(0)).count() == 0
