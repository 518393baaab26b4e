"""Credentials left in texts: candidate strings judged by a random forest.

Every long run of key-like characters is a candidate.  The forest sees its length,
how often it changes between letters, capitals and digits, how much of it consists of
words the corpus uses elsewhere, whether it stands in a path, and the words around
it, and learns from labelled findings which candidates are false alarms.  Where no findings are
given, they are made from the texts: strings assigned to a credential's name, and look-alikes
in the very same places.  All steps are DataFrame expressions and MLlib.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.llm.common import matches_in, stored

_KEY = "A-Za-z0-9+/_=-"
CANDIDATE = rf"(?:\G|(?<![{_KEY}]))[{_KEY}]{{16,}}+"
#: Names that credentials are assigned to, and the marks of an assignment.
CREDENTIAL_NAMES = "token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer"
ASSIGNED = rf"(?i)({CREDENTIAL_NAMES})[a-z_-]*[\"']?\s*(=|:|=>)\s*[\"']?$"
#: Names of values that look like keys and are public.
HARMLESS_NAMES = "commit|revision|sha-?[0-9]+|md5|checksum|digest|integrity|etag|uuid"
#: What the place of a candidate says about it, rather than its form.
EVIDENCE = ("named", "assigned", "quoted")
FEATURES = ("length", "variety", "changes", "digits", "capitals", "marks", "hexadecimal", "in_words", "in_path", "harmless", *EVIDENCE)


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``value``, ``before`` and ``after`` of every key-like run in the whole texts."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.explode(matches_in(text, CANDIDATE, 40)).alias("m")).select("doc_id", "m.*")


def corpus_words(docs: DataFrame, found: DataFrame, least: int = 3) -> DataFrame:
    """The letter runs of the candidates that occur ``least`` times or more as words of their own in the corpus."""
    runs = found.select(F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word")).distinct()
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word") >= 3).groupBy("word").count()
    return words.where(F.col("count") >= least).join(runs, "word", "left_semi").select("word")


def describe(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the forest's inputs to each candidate."""
    value, length = F.col("value"), F.char_length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    change = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
    parts = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    covered = parts.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    return found.join(covered, "value", "left").withColumns({
        "length": length.cast("double"), "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(32)), "changes": share(change), "digits": share("[0-9]"), "capitals": share("[A-Z]"), "marks": share("[^A-Za-z0-9]"),
        "hexadecimal": value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"), "in_words": F.coalesce("covered", F.lit(0)) / length,
        "in_path": (F.col("before").rlike(r"[/\\.]$") | value.contains("/") | F.col("after").rlike(r"^(\.[a-z]|/)")).cast("double"),
        "harmless": F.col("before").rlike(f"(?i)\\b({HARMLESS_NAMES})\\W{{0,4}}$").cast("double"),
        "named": F.col("before").rlike(f"(?i){CREDENTIAL_NAMES}").cast("double"), "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": (F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")).cast("double"),
    }).drop("covered")


def made_findings(found: DataFrame) -> DataFrame:
    """Candidates whose surroundings settle their ``label``, and look-alikes made from them.

    A mixed string assigned to a credential's name is a credential (1), and so is a random key of another
    alphabet in its place.  Words joined by marks, a mask and a value named as a
    public digest are none (0), in the same place and of lengths from the same range.  So what tells the two apart is the form.  Strings
    of letters only or digits only that no such name introduces are no credentials either.
    """
    plain = F.col("value").rlike("^([A-Za-z]+|[0-9]+)$")
    assigned = found.where(F.col("before").rlike(ASSIGNED) & ~plain)
    words = F.regexp_extract_all(F.concat_ws(" ", "before", "after"), F.lit("[A-Za-z]{3,}"), F.lit(0))
    mark = F.element_at(F.array(*[F.lit(m) for m in "-/_"]), F.pmod(F.xxhash64("value"), F.lit(3)).cast("int") + 1)
    length = F.pmod(F.xxhash64("after", "value"), F.lit(25)).cast("int") + 16
    mask = F.regexp_replace(F.regexp_replace("value", "[A-Za-z0-9]", "x"), "(xxxx)(?=x)", "$1-")
    case = lambda value, label, before=F.col("before"): F.struct(value.alias("value"), before.alias("before"), F.lit(label).alias("label"))
    cases = F.array(case(F.col("value"), 1.0), case(F.left(F.base64(F.unhex(F.sha2("value", 256))), length), 1.0),
                    case(F.left(F.replace(F.array_join(words, "-"), F.lit("-"), mark), length), 0.0), case(F.left(mask, length), 0.0),
                    case(F.col("value"), 0.0, F.concat(F.left("before", F.lit(20)), F.lit(" sha256: "))))
    made = assigned.select("after", F.inline(cases)).where(F.length("value") >= 16)
    ordinary = found.where(plain & ~F.col("before").rlike(f"(?i){CREDENTIAL_NAMES}")).select("after", "value", "before", F.lit(0.0).alias("label"))
    return made.unionByName(ordinary)


def train(labelled: DataFrame, max_rows: int = 20_000) -> PipelineModel | None:
    """Fit on at most ``max_rows`` described findings with a 0/1 ``label``; None if only one class is there.

    Half of the findings are learned without their evidence, so that keys are known by their form where no name introduces them.
    """
    rows = labelled.where("label IS NOT NULL").orderBy(F.xxhash64("value", "before"), "value", "before", "after").limit(max_rows)
    rows = rows.withColumns({c: F.when(F.pmod(F.xxhash64("value"), F.lit(2)) == 0, F.col(c)).otherwise(0.0) for c in EVIDENCE})
    rows = stored(rows.select(*FEATURES, "label"), "findings")
    if rows.select("label").distinct().count() < 2:
        return None
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="inputs")
    forest = RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=40, maxDepth=6, featureSubsetStrategy="3", seed=5)
    return PipelineModel([inputs, forest.fit(inputs.transform(rows))])


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """Candidates the forest takes for credentials: ``doc_id``, ``start``, ``end``, ``value`` and ``score``.

    ``findings`` are judged candidates to learn from: ``doc_id``, ``start``, ``end`` and a ``label`` of 1 for credentials, 0
    for false alarms.  Without them the labels come from :func:`made_findings`.
    Offsets count code points.  Texts that are NULL, empty or without candidates have no row;
    without findings of both labels nothing is judged and the result is empty.
    """
    found = stored(candidates(docs), "candidates")
    made = stored(made_findings(found), "made-findings") if findings is None else None
    words = stored(corpus_words(docs, found if made is None else found.select("value").union(made.select("value"))), "words")
    described = stored(describe(found, words), "described")
    place = ["doc_id", "start", "end"]
    model = train(describe(made, words) if findings is None else described.join(findings.select(*place, F.col("label").cast("double").alias("label")), place))
    if model is None:
        return described.select(*place, "value", F.lit(0.0).alias("score")).limit(0)
    judged = model.transform(described).withColumn("score", vector_to_array("probability")[1])
    return judged.where(F.col("score") >= least).select(*place, "value", "score")
