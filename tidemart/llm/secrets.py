"""Find leaked credentials, with a random forest that removes false alarms.

Candidates are long mixed words. Each is described by its length, character
transitions, dictionary coverage, path form and neighbouring words, all as SQL
expressions; Spark's random forest learns from labelled findings which of them
are secrets. The dictionary is the words that the documents themselves use.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of at least 16 characters that credentials are made of, with a digit, and
#: up to 40 characters before and 20 after it. Only the run itself is consumed, so
#: that neighbours on a line are all found.
CANDIDATE = (r"(?<![A-Za-z0-9+/=_.@:\-])(?=[A-Za-z+/=_.@:\-]{0,80}[0-9])(?=[A-Za-z0-9+/=_.@:\-]{16})"
             r"(?<=((?<![^\n])[^\n]{0,39}|[^\n]{40}))([A-Za-z0-9+/=_.@:\-]{16,})(?=([^\n]{0,20}))")
#: The name in ``name=value`` or ``name:value``, if the value alone is a candidate.
#: Addresses (``https://``, ``fe80:0:``) have none.
NAME = (r"^((?![0-9A-Fa-f]{1,4}:)(?:[A-Za-z_][A-Za-z0-9_.\-]*[=:](?!//))+)"
        r"(?=[A-Za-z+/=_.@:\-]{0,80}[0-9])[A-Za-z0-9+/=_.@:\-]{16,}$")
#: Words that stand beside credentials.
NEAR_SECRETS = r"(?i)(token|secret|passw|pwd|api.?key|auth|credential|private|bearer)"
#: A word of running text: letters alone between blanks, brackets or sentence marks.
WORD = r"(?<![^\s(\"'])([A-Za-z]{3,})(?=[.,;:!?)\"']*(?:\s|$))"
#: The parts of a candidate that may be words: ``parseHttpURL`` has parse, Http and URL.
WORD_PARTS = r"[A-Z]?[a-z]{2,}|[A-Z]{3,}(?![a-z])"

FEATURES = ["length", "digits", "capitals", "distinct", "switches", "in_words", "path_marks", "hex_only",
            "near_secret", "assigned", "quoted"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, ``candidate`` and the text around it.

    A name that the candidate is assigned to belongs to the text ``before`` it, also
    without a space between. NULL texts have none, and repeated rows repeat theirs.
    """
    part = lambda k: F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(k))
    found = F.arrays_zip(part(1).alias("before"), part(2).alias("word"), part(3).alias("after"))
    rows = (docs.where(F.col("text").rlike(r"[A-Za-z0-9+/=_.@:\-]{16}")).select("doc_id", F.posexplode(found).alias("at", "span"))
            .select("doc_id", "at", "span.*").withColumn("name", F.regexp_extract("word", NAME, 1)))
    return rows.select("doc_id", "at", F.concat("before", "name").alias("before"),
                       F.expr("substring(word, length(name) + 1)").alias("candidate"), "after")


def common_words(docs: DataFrame, least_documents: int = 5) -> DataFrame:
    """The lower-case ``word`` of three ASCII letters or more that at least
    ``least_documents`` rows of ``docs`` use in running text. NULL texts have none."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(1)))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").count()
            .where(F.col("count") >= least_documents).select("word"))


def dictionary_coverage(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Per distinct ``candidate`` with a part among ``words``: the share ``in_words`` of its characters in such parts."""
    part = F.posexplode(F.regexp_extract_all("candidate", F.lit(WORD_PARTS), F.lit(0))).alias("place", "part")
    parts = findings.select("candidate").distinct().select("candidate", part).withColumn("word", F.lower("part"))
    return (parts.join(words, "word", "left_semi").groupBy("candidate")
            .agg((F.sum(F.length("word")) / F.first(F.char_length("candidate"))).alias("in_words")))


def describe(findings: DataFrame, words: DataFrame) -> DataFrame:
    """``findings`` with the features the forest reads; ``words`` is the dictionary."""
    text = F.col("candidate")
    size = F.char_length(text)
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    before = F.coalesce("before", F.lit(""))
    covered = findings.drop("in_words").join(dictionary_coverage(findings, words), "candidate", "left")
    return covered.withColumns({
        "length": size.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / F.least(size, F.lit(64)),
        # changes between letters, digits and signs
        "switches": share("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "in_words": F.coalesce("in_words", F.lit(0.0)),
        "path_marks": F.regexp_count(text, F.lit(r"[/.@:]")).cast("double"),
        "hex_only": text.rlike("^[0-9A-Fa-f]+$").cast("double"),
        "near_secret": before.rlike(NEAR_SECRETS).cast("double"),
        "assigned": before.rlike("[=:] *[\"']?$").cast("double"), "quoted": before.rlike("[\"']$").cast("double")})


def train_filter(labelled: DataFrame, words: DataFrame, most_rows: int = 200_000, trees: int = 20, depth: int = 6) -> PipelineModel:
    """A random forest for findings labelled with ``is_secret``.

    It learns from at most ``most_rows`` labelled findings, chosen by hash. Both
    kinds must be among them.
    """
    rows = labelled.where("is_secret is not null and candidate is not null")
    share = min(1.0, most_rows / max(1, rows.count()))
    rows = describe(rows.where(F.pmod(F.xxhash64("candidate", "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)), words)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(
        rows.withColumn("label", F.col("is_secret").cast("double")))


def probability(column: str = "probability") -> Column:
    return vector_to_array(column)[1]


def classify(findings: DataFrame, model: PipelineModel, words: DataFrame, least: float = 0.5) -> DataFrame:
    """Findings with ``secret_probability`` and ``is_secret`` (at least ``least``).

    Repeated findings are judged alike, and no findings give no rows.
    """
    scored = model.transform(describe(findings, words)).withColumn("secret_probability", probability())
    return scored.withColumn("is_secret", F.col("secret_probability") >= least).select(
        *findings.columns, "secret_probability", "is_secret")


def scan_secrets(docs: DataFrame, model: PipelineModel, words: DataFrame) -> DataFrame:
    """Every candidate of every document, judged by the forest. Texts are read whole;
    NULL and empty ones, and an empty table, give no rows."""
    return classify(find_candidates(docs), model, words)
