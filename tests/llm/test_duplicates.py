"""Line alignment and near-duplicate classes against plain versions."""

import random

from tidemart.llm import lines, near_duplicates

DOCS = "doc_id long, text string, label string, old int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_patience_blocks_keep_the_order():
    assert lines.patience_blocks([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [(1, 1, 2), (3, 4, 1)]
    assert lines.patience_blocks([5, 5, 1, 5], [5, 1, 5, 5]) == [(1, 0, 3)]
    assert lines.patience_blocks([], [1]) == [] == lines.patience_blocks([7, 7], [7, 7])
    for seed in range(200):
        rng = random.Random(seed)
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        ends = (0, 0)
        for i, j, n in lines.patience_blocks(a, b):
            assert n > 0 and a[i:i + n] == b[j:j + n] and i >= ends[0] and j >= ends[1]
            ends = i + n, j + n


def test_repeated_passages_go_from_later_documents(spark):
    passage = "\n".join(" ".join(words(k, 15)) for k in range(4))
    own = [" ".join(words(100 + k, 30)) for k in range(5)]
    rows = [(1, f"{own[0]}\n{passage}"), (2, f"{passage}\n{own[1]}"), (3, f"{own[2]}\n{passage}\n{own[3]}"),
            (4, f"{own[0]}\n{passage}"), (5, own[4] + "\nshared by all"), (6, "shared by all"), (7, None), (8, ""),
            (None, passage), (5, own[4] + "\nshared by all")]
    left = lines.delete_repeated_lines(frame(spark, rows))
    got = sorted(((r.doc_id or 0), r.text) for r in left.collect() if r.text is not None)
    assert got == sorted([(1, rows[0][1]), (2, own[1]), (3, f"{own[2]}\n{own[3]}"), (4, ""), (5, rows[4][1]),
                          (5, rows[4][1]), (6, "shared by all"), (8, ""), (0, passage)])
    assert left.columns == ["doc_id", "text", "label", "old", "n_deleted"]
    assert lines.delete_repeated_lines(frame(spark, rows).limit(0)).count() == 0


def brute_repeats(rows):
    """Lines of each row that lie in a run of 20 words or more that a document with a smaller id holds."""
    texts = [(i, t.split("\n")) for i, t in rows]
    for i, new in texts:
        gone = set()
        for j, old in texts:
            if j < i:
                for a in range(len(old)):
                    for b in range(len(new)):
                        n = 0
                        while a + n < len(old) and b + n < len(new) and old[a + n] == new[b + n]:
                            n += 1
                        if sum(len(x.split()) for x in new[b:b + n]) >= 20:
                            gone |= set(range(b, b + n))
        yield i, "\n".join(x for k, x in enumerate(new) if k not in gone), len(gone)


def test_moved_doubled_and_scattered_passages_go_as_in_all_pairs(spark):
    rng = random.Random(3)
    passages = [[" ".join(words(k * 50 + j, rng.choice([0, 3, 14]))) for j in range(5)] + [" ".join(words(k + 9000, 21))] for k in range(12)]
    passages += [["again and again"] * 8]  # no line stands once
    rows = []
    for k in range(60):
        parts = [*rng.choices(passages, k=rng.randint(0, 4)), *([" ".join(words(10**5 + 10 * k + j, 12))] for j in range(3))]
        rng.shuffle(parts)
        rows.append((k - k % 3, "\n".join(x for p in parts for x in p)))  # three different texts share an id
    got = [(r.doc_id, r.text, r.n_deleted) for r in lines.delete_repeated_lines(frame(spark, rows)).collect()]
    want = list(brute_repeats(rows))
    assert sorted(got) == sorted(want) and sum(w[2] for w in want) > 300
    # each line of the last document stands first in another one, but together only in the second last
    own = [" ".join(words(777 + k, 9)) for k in range(4)]
    spread = [(k, f"{' '.join(words(k, 30))}\n{x}") for k, x in enumerate(own)] + [(8, "\n".join(own)), (9, "\n".join(own))]
    assert {r.doc_id: r.n_deleted for r in lines.delete_repeated_lines(frame(spark, spread)).collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 8: 0, 9: 4}
    clash = spark.createDataFrame([(1, own[0] * 3, 5, 6), (2, own[0] * 3, 5, 6)], "doc_id long, text string, repeated int, row int")
    assert sorted(lines.delete_repeated_lines(clash).collect()) == [(1, own[0] * 3, 5, 6, 0), (2, "", 5, 6, 1)]


def test_classes_equal_those_of_all_pairs(spark):
    rows = []
    for group in range(12):
        base = words(group, 200)
        for copy in range(4):
            text = list(base)
            for k in range(copy):  # each changed word touches five shingles
                text[20 + 50 * k] = f"new{group}-{copy}-{k}"
            rows.append((group * 10 + copy, " ".join(text)))
    rows += [(500, None), (501, ""), (502, "one two"), (503, "one two"), (504, "one three"), (None, "one two"),
             (0, rows[0][1]), (505, " ".join(words(77, 30_000)))]
    classes = near_duplicates.near_duplicate_classes(frame(spark, rows))
    got = {r.doc_id: r.class_id for r in classes.collect()}
    assert all(got[g * 10 + c] == g * 10 for g in range(12) for c in range(4))
    assert [got[k] for k in range(500, 506)] == [500, 500, 502, 502, 504, 505]
    kept = near_duplicates.drop_near_duplicates(frame(spark, rows))
    assert kept.count() == 12 + 4 + 1 and kept.columns == ["doc_id", "text", "label", "old"]
    assert near_duplicates.near_duplicate_classes(frame(spark, rows).limit(0)).count() == 0


def test_a_chain_of_links_is_one_class(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.label for r in near_duplicates.connect(links).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {100: 100, 101: 100}


def test_altered_copies_of_a_common_text_stay_together(spark):
    # one text in nine is this one, each time with two other words far apart
    base = words(7, 100)
    rows = [(k, " ".join(words(1000 + k, 100))) for k in range(540)]
    for k in range(0, 540, 9):
        rows[k] = k, " ".join([*base[:30], f"x{k}", *base[31:70], f"y{k}", *base[71:]])
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, rows)).collect()}
    assert all(got[k] == (0 if k % 9 == 0 else k) for k in range(540))


def test_links_inside_a_family_with_one_template_are_found(spark, monkeypatch):
    # all texts share a template and are 77 % alike; each odd one and that before it are 83 % alike
    template = words(5, 174)
    rows = [(k, " ".join(template + words(100 + k // 2, 8) + words(1000 + k, 18))) for k in range(60)]
    monkeypatch.setattr(near_duplicates, "TILE", 16)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, rows)).collect()}
    assert got == {k: k // 2 * 2 for k in range(60)}
