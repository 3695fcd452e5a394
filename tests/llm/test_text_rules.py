"""Quality rules, licence templates, secrets and benchmark matching on small made-up rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemart.llm import decontamination, licences, quality, secrets

DOCS = "doc_id long, text string, hash string, words int"  # the last two clash with inner names


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS)


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_count(spark):
    texts = [None, "", " \n\t ", "a", "a a a a a", "one two three one two three\nx\nx\n\n\nx", "é#ü |x| <y> z",
             "a b c d a b c", "w " * 5000 + "end", "\x0b\x0cq\r\nq\r\n"]
    rows = quality.text_statistics(frame(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == brute_statistics(text), text


def test_rules_are_learned_and_hold_on_other_rows(spark):
    good = [" ".join(f"word{k * j % 997}" for j in range(60)) for k in range(1, 301)]
    bad = [" ".join(f"word{k * j % 991}##" for j in range(60)) for k in range(1, 101)]
    docs = frame(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(0, 400, 2)] + [(None, 1), (2, None)],
                                   "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality.judge_documents(docs, labels).collect()}
    assert all(judged[k].kept == (k < 300) for k in range(400))
    assert judged[400].base_failed and not judged[401].kept
    assert quality.judge_documents(docs.limit(0), labels).count() == 0


def test_no_labels_mean_no_rules(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    text = " ".join(f"w{k}" for k in range(60))
    assert [r.kept for r in quality.judge_documents(frame(spark, [text]), labels).collect()] == [True]


def test_licence_places_and_labels(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "cc by CC-BY", "GNU General Public License", "accby all rights, reserved!",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction",
             "Permission is hereby granted, free of charge, to no person", None, "", "x " * 50_000 + "cc by"]
    rows = licences.scan_licences(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for r in rows] == [
        (1, 2, 2, "cc-by,cc-by-notice"), (2, 0, 2, "cc-by"), (1, 1, 1, "gpl"), (1, 1, 1, "reserved"),
        (0, None, None, "mit-grant"), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""),
        (1, 50_000, 50_000, "cc-by")]


def test_templates_need_all_mandatory_words():
    automaton = licences.TokenAutomaton("a b [c d] {1-2} e")
    accepts = lambda text: automaton.accepts_prefix(iter(text.encode().split()))
    assert accepts("a b x e") and accepts("a b c d x y e rest") and accepts("a b c e")
    assert not accepts("a b e") and not accepts("a b x y z e") and not accepts("a x e") and not accepts("a b x")
    with pytest.raises(ValueError):
        licences.TokenAutomaton("[a] b")


QUESTION = "a train leaves the station with 40 passengers and after 3 km meets Anna who counts 40 empty seats in it"


def test_changed_questions_are_found_if_values_stay_consistent(spark):
    lead = "some other words come first and then it says "
    texts = [lead + QUESTION, lead + QUESTION.replace("40", "55").replace("Anna", "Olga").upper().lower(),
             lead + QUESTION.replace("40", "55"), lead + QUESTION.replace("40 p", "41 p"), "no such thing " * 30, None, ""]
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "")], "item_id long, text string")
    leaks = {r.doc_id: r for r in decontamination.find_leaks(frame(spark, texts), items).collect()}
    assert set(leaks) == {0, 1, 2}  # in text 3, one value became two
    assert not leaks[0].changed and leaks[2].changed and leaks[0].item_id == 7
    kept = decontamination.remove_leaks(frame(spark, texts), items)
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 6} and "hash" in kept.columns
    assert decontamination.find_leaks(frame(spark, texts), items.limit(0)).count() == 0


def test_items_are_found_at_every_position(spark):
    short, longer = "which river crosses this old town", "the quick surveyor measured the western bridge before noon and after every flood of that year"
    changed = longer.replace("noon", "dusk")
    lead = "some other words that come first in a text which is about no such thing at all".split()
    texts = [" ".join([*lead[:k], item, "and so on"]) for item in (short, longer, changed) for k in range(len(lead))]
    items = spark.createDataFrame([(1, short), (2, longer)], "item_id long, text string")
    leaks = decontamination.find_leaks(frame(spark, texts), items).collect()
    n = len(lead)
    assert sorted((r.doc_id, r.item_id, r.position) for r in leaks) == [(k, 1 if k < n else 2, k % n) for k in range(3 * n)]


def test_the_forest_tells_keys_from_numbers_in_held_out_findings(spark):
    # made-up credentials
    key = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 40)
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 2 == 0, F.concat(F.lit('api token = "'), key, F.lit('" ok'))).otherwise(
        F.concat(F.lit("call 1234567890"), (F.col("id") + 100000).cast("string"), F.lit(" now"))).alias("text"))
    found = secrets.find_candidates(docs).withColumn("is_secret", F.col("doc_id") % 2 == 0)
    assert found.count() == 400
    words = secrets.common_words(docs)
    model = secrets.train_filter(found.where("doc_id < 200"), words)
    judged = secrets.classify(found.where("doc_id >= 200").drop("is_secret"), model, words)
    assert judged.where("is_secret <> (doc_id % 2 = 0)").count() == 0
    assert secrets.scan_secrets(frame(spark, [None, "", "short 123"]), model, words).count() == 0


def test_coverage_counts_the_parts_that_the_documents_use_as_words(spark):
    texts = ["The parser, (config) reads.", "the PARSER config\nxqzvw9", "the parser config", None, "", "the the the reads"]
    words = secrets.common_words(frame(spark, texts), least_documents=3)
    assert sorted(r.word for r in words.collect()) == ["config", "parser", "the"]
    # made-up identifiers and a made-up key
    found = spark.createDataFrame([(k, c) for k, c in enumerate(
        ["theParserCONFIG1/config", "a8Qz7Lm2Xw9Rt4Vb6", "parser-parser-12", "parser-parser-12", None])], "doc_id long, candidate string")
    got = {r.candidate: r.in_words for r in secrets.dictionary_coverage(found, words).collect()}
    assert got == pytest.approx({"theParserCONFIG1/config": 21 / 23, "parser-parser-12": 12 / 16})


def test_neighbouring_candidates_and_unspaced_names_are_found(spark):
    # made-up credentials and addresses
    key, mail = "9f8e7d6c5b4a39281706", "someone.else42@example.org"
    texts = [f'{mail}, token = "{key}" {key}', f"api_key={key}", f"a\nenv:api.token:{key}=\nb", f"https://example.org/{key}",
             "fe80:0000:0000:0000:0202:b3ff:fe1e:8329", "password=short123456", "x" * 50 + f" {key}"]
    got = [(r.doc_id, r.before, r.candidate, r.after) for r in
           secrets.find_candidates(frame(spark, texts)).orderBy("doc_id", "at").collect()]
    assert got == [
        (0, "", mail, f', token = "{key}'[:20]), (0, f'{mail}, token = "'[-40:], key, f'" {key}'[:20]),
        (0, f'{mail}, token = "{key}" '[-40:], key, ""), (1, "api_key=", key, ""), (2, "env:api.token:", key + "=", ""),
        (3, "", texts[3], ""), (4, "", texts[4], ""), (5, "", texts[5], ""), (6, "x" * 39 + " ", key, "")]
    features = secrets.describe(secrets.find_candidates(frame(spark, texts[1:2])), secrets.common_words(frame(spark, texts))).first()
    assert features.near_secret == features.assigned == 1
