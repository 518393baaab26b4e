"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

High-recall patterns propose spans, which may overlap.  A span that passes its
kind's strict rule (number ranges, digit counts, check digit) is always taken.
Boosted trees over format and context then judge the remaining proposals: they
are trained on the strict rules' verdicts and on loosely written proposals whose form
or surroundings tell what they are, and a threshold per kind, calibrated on scores of
trees that did not see the proposal, decides what is taken as well.  Everything runs
as DataFrame expressions and MLlib; offsets count code points.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.llm.common import free_name, matches_in, stored

KINDS = ("email", "ip", "card", "phone")

# Proposing patterns per kind.  A guard in front of a run of characters (start of the
# run, or the end of the last match) keeps very long runs linear; the matches are
# those of the plain pattern.
_LOCAL = "A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]++ ?(?:@|\(at\)|\[at\]|at ) ?[A-Za-z0-9-]++ ?(?:\.|\(dot\)|\[dot\]|dot ) ?[A-Za-z]{{2,}}+",
    "phone": r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: A text without this has no match of the pattern, so the pattern is not tried.
_NEEDS = {"email": r"@|\(at\)|\[at\]| at [A-Za-z0-9-]+ dot ", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": "[+][0-9]|[0-9]{3}"}
_CONTEXT = {"email": "mail|contact|write|address", "ip": "ip|host|server|address|network", "card": "card|visa|pay|credit|account", "phone": "phone|tel|call|fax|mobile"}
#: Words before a number that is no phone number, and addresses that are spelled out beyond doubt.
_OTHER_NUMBER = r"(?i)\b(order|invoice|ref|reference|isbn|serial|part|item|ticket|case|id|no)\b[^A-Za-z0-9]*$"
_SPELLED = r"(?i)[(\[]at[)\]]| at [a-z0-9-]+ dot (com|org|net|edu|gov|info)$"
FEATURES = ("kind", "length", "digits", "letters", "marks", "groups", "first_digit", "opens_word", "closes_word", "spelled", "other_number", "strict_pattern")
#: Parts into which the proposals are dealt; each is scored by trees fitted on the rest.
PARTS = 2


def _check_digit_fits(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    backwards = F.reverse(digits)

    def worth(i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    """The strict rule of a kind for a match of its strict pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _check_digit_fits(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def proposals(text: Column) -> Column:
    """All proposed spans of a text: (kind, start, end, strict, taken, value, before, after); NULL has none.

    ``kind`` is a place in ``KINDS``; ``strict`` tells the proposing pattern and ``taken`` whether the strict rule passed.
    """
    text = F.coalesce(text, F.lit(""))
    empty = F.array().cast("array<struct<kind:int,start:int,end:int,strict:boolean,taken:boolean,value:string,before:string,after:string>>")

    def named(kind: str, strict: bool):
        def span(m: Column) -> Column:
            taken = _passes(kind, m["value"]) if strict else F.lit(False)
            return F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit(strict).alias("strict"),
                            taken.alias("taken"), m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after"))

        return span

    parts = [
        F.when(text.rlike(_NEEDS[kind]), F.transform(matches_in(text, pattern), named(kind, patterns is STRICT))).otherwise(empty)
        for patterns in (STRICT, LOOSE) for kind, pattern in patterns.items()
    ]
    return F.concat(*parts)


def taken_spans(found: Column) -> Column:
    """The proposals that pass their strict rule, as (kind, start, end) by kind and start."""
    strict = F.filter(found, lambda s: s["taken"])
    return F.array_sort(F.transform(strict, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def _features(candidates: DataFrame) -> DataFrame:
    """Format and context of each proposal, as numbers; ``hinted`` serves for labels only."""
    value = F.col("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    hints = F.concat_ws(" ", "before", "after")
    hinted = F.coalesce(*[F.when(F.col("kind") == k, hints.rlike(f"(?i){_CONTEXT[kind]}")) for k, kind in enumerate(KINDS)])
    return candidates.withColumns({
        "length": F.char_length(value).cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "marks": count("[^A-Za-z0-9]"),
        "groups": count("[0-9]+"), "first_digit": F.coalesce(F.regexp_extract(value, "([0-9])", 1).try_cast("double"), F.lit(-1.0)),
        "opens_word": F.col("before").rlike(r"(^|\s)$").cast("double"), "closes_word": F.col("after").rlike(r"^(\s|$)").cast("double"),
        "hinted": hinted, "spelled": value.rlike(_SPELLED).cast("double"), "other_number": F.col("before").rlike(_OTHER_NUMBER).cast("double"), "strict_pattern": F.col("strict").cast("double"),
    })


def _label() -> Column:
    """1 or 0 where there is evidence of what a proposal is, else NULL.

    The context words that make a loose proposal positive are no feature, so the
    trees learn its form and also find the same form without such a word.
    """
    email = F.col("kind") == KINDS.index("email")
    by_rule = F.when(F.col("strict"), F.col("taken")).when(F.col("inside"), True).when(F.col("touches"), False)
    by_form = by_rule.when(email, F.col("spelled") == 1).when(F.col("other_number") == 1, False)
    return by_form.when(F.col("hinted"), True).cast("double")


@dataclass
class Judge:
    """Fitted trees and the least score per kind; without trees nothing beyond the strict rules is taken."""

    model: PipelineModel | None
    thresholds: dict[int, float]


def train_judge(candidates: DataFrame, precision: float = 0.9) -> Judge:
    """Fit on all proposals; those that look the same to the trees are counted, so the fit stays small.

    Proposals without evidence of what they are take no part.  Per kind the threshold is the lowest
    score at which all others, without those that the strict rules take anyway, reach the precision; a kind
    that never reaches it takes nothing more.  For this, proposals are dealt into parts by a hash of text and
    surroundings, and each part is scored by trees fitted on the rest.
    """
    part = F.pmod(F.xxhash64("value", "before", "after", "start"), F.lit(PARTS))
    labelled = _features(candidates).withColumns({"label": _label(), "part": part}).where("label IS NOT NULL")
    counted = stored(labelled.groupBy(*FEATURES, "label", "part", "taken").agg(F.count("*").cast("double").alias("n")), "proposals")
    seen = [(r["part"], r["label"]) for r in counted.select("part", "label").distinct().collect()]
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="inputs")
    trees = GBTClassifier(featuresCol="inputs", labelCol="label", weightCol="n", maxIter=15, maxDepth=4, seed=11)

    def fit(without: int | None) -> PipelineModel:
        training = counted if without is None else counted.where(F.col("part") != without)
        return PipelineModel([inputs, trees.fit(inputs.transform(training))])

    # Trees need both labels; of very few proposals, the rest may have only one, and then the part sets no threshold.
    parts = [k for k in range(PARTS) if len({label for other, label in seen if other != k}) == 2]
    if not parts:
        return Judge(None, {})
    model = fit(None)
    scored = reduce(DataFrame.unionByName, [_scored(counted.where((F.col("part") == k) & ~F.col("taken")), fit(k)) for k in parts])
    table = scored.groupBy("kind", (F.floor(F.col("score") * 100) / 100).alias("score")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect()
    thresholds: dict[int, float] = {}
    for kind in range(len(KINDS)):
        right = n = 0
        for row in (r for r in table if r["kind"] == kind):
            right, n = right + row["right"], n + row["n"]
            if right >= precision * n:
                thresholds[kind] = row["score"]
    return Judge(model, thresholds)


def _scored(candidates: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(candidates).withColumn("score", vector_to_array("probability")[1]).drop("inputs", "rawPrediction", "probability", "prediction")


def find_personal_data(docs: DataFrame, spans: str = "spans", strict: str = "strict_spans") -> DataFrame:
    """Add two arrays of (kind, start, end) to the documents: all spans taken, and those of the strict rules alone.

    Both are ordered by kind (a place in ``KINDS``) and start; NULL and empty texts have none.
    Added spans never overlap a strict one, and of two that overlap the better scored stays.
    """
    digest, doc = free_name(docs, "text_key"), F.md5(F.coalesce("text", F.lit("")))
    found = docs.select(doc.alias("key"), proposals(F.col("text")).alias("found")).where(F.size("found") > 0)
    found = stored(found.dropDuplicates(["key"]).withColumn("passed", taken_spans(F.col("found"))), "found")

    def placed(c: Column) -> Column:
        inside = F.exists("passed", lambda o: (o["start"] <= c["start"]) & (o["end"] >= c["end"]) & (o["kind"] == c["kind"]))
        touches = F.exists("passed", lambda o: (o["start"] < c["end"]) & (o["end"] > c["start"]))
        return F.struct(c.alias("span"), inside.alias("inside"), touches.alias("touches"))

    # The comparison happens inside the array, so exploding never copies a text's whole list once per span.
    candidates = found.select("key", F.explode(F.transform("found", placed)).alias("c")).select("key", "c.span.*", "c.inside", "c.touches")

    judge = train_judge(candidates)
    added = found.select("key", F.array().cast("array<struct<kind:int,start:int,end:int>>").alias("added")).limit(0)
    if judge.model and judge.thresholds:
        least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(t)) for k, t in judge.thresholds.items()])
        good = _scored(_features(candidates.where("NOT touches")), judge.model).where(F.col("score") >= least)
        rows = good.groupBy("key").agg(F.collect_set(F.struct("score", "kind", "start", "end")).alias("rows"))
        better = lambda o, s: (o["start"] < s["end"]) & (o["end"] > s["start"]) & (o > s)
        best = F.filter("rows", lambda s: ~F.exists("rows", lambda o: better(o, s)))
        added = rows.select("key", F.transform(best, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("added"))

    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    known = found.select("key", F.col("passed").alias(strict)).join(added, "key", "left")
    known = known.select(F.col("key").alias(digest), strict, F.array_sort(F.concat(strict, F.coalesce("added", none))).alias(spans))
    joined = docs.withColumn(digest, doc).join(known, digest, "left").drop(digest)
    return joined.withColumns({strict: F.coalesce(strict, none), spans: F.coalesce(spans, none)})


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets, such as ``[email]``."""
    spans, strict = free_name(docs, "spans"), free_name(docs, "strict_spans")
    # Most texts hold nothing that any pattern could match; they pass without the join on their text.
    possible = F.coalesce(F.col("text").rlike("|".join(_NEEDS.values())), F.lit(False))
    found = find_personal_data(docs.where(possible), spans, strict)
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(state: Column, s: Column) -> Column:
        start = F.greatest(s["start"], state["at"])
        kept = F.substr(F.col("text"), state["at"] + 1, start - state["at"])
        fresh = s["end"] > state["at"]
        return F.struct(F.greatest(s["end"], state["at"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], F.array(kept, names[s["kind"]]))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substr(F.col("text"), state["at"] + 1))
    text = F.when(F.size(spans) == 0, F.col("text")).otherwise(F.aggregate(ordered, start, cut, rest))
    return docs.where(~possible).unionByName(found.withColumn("text", text).select(docs.columns))
