"""What each filter of a cleaning chain removes, in every order the filters could run.

A document fails some of up to five filters.  Bit ``s`` of its 32-bit survival
word tells whether it passes when the filters in subset ``s`` are applied.  The
number of documents that survive a subset, per part of the corpus and label, is
the count of set bits at one position of all words, and every figure of every
order follows from these 32 counts: what a filter removes after others is the
difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.llm.common import stored

FILTERS = "ABCDE"
#: Survival word of every combination of failed filters: bit ``s`` is set where subset ``s`` holds none of them.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(32) if not s & failed) for failed in range(32)], np.uint32)
#: The filter that compares documents with each other; the others look at one text.
REPEATED = 1 << FILTERS.index("E")

_MARKS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def failed_filters(text: str | None) -> int:
    """Bits of the filters A to D that a text fails; NULL counts as empty.

    A: under 200 words; B: less than half of the words are distinct; C: over 2% of
    the characters are A-Z; D: holds one of ``#$%&*|``.  Words are free of ASCII white space.
    """
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    marked = len(data.translate(None, _MARKS)) < len(data)
    return (len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 2 * len(text)) << 2 | marked << 3


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, by carry-save addition.

    Three words of one weight are added bit by bit into a sum of that weight and a
    carry of the next, until two words at most are left per weight.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third : 2 * third], words[2 * third : 3 * third], words[3 * third :]
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, rest])
        for word in words:
            counts += weight * ((int(word) >> np.arange(32)) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _count_survivors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch, part and kind of label: the words' bit counts."""
    for batch in batches:
        rows = [(*key, positional_popcount(group.to_numpy(np.int64).astype(np.uint32))) for key, group in batch.groupby(["part", "good", "toxic"])["word"]]
        yield pd.DataFrame(rows, columns=["part", "good", "toxic", "survivors"])


def _all_orders(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per part, every order of the filters and every step, from the survivors of each subset."""
    everything = (1 << len(FILTERS)) - 1
    for batch in batches:
        for part, every, good, toxic in batch.itertuples(index=False):
            rows, removed_in_all = [], dict.fromkeys(FILTERS, 0)
            for order in permutations(FILTERS):
                before = 0
                for step, name in enumerate(order, 1):
                    own = 1 << FILTERS.index(name)
                    after = before | own
                    removed = every[before] - every[after]
                    removed_in_all[name] += removed
                    rows.append((part, "".join(order), step, every[after], removed, every[0] - every[own] - removed,
                                 every[everything ^ own] - every[everything], good[before] - good[after], toxic[before] - toxic[after]))
                    before = after
            table = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
            names = [order[step - 1] for order, step in zip(table["filter_order"], table["step"])]
            yield table.assign(shapley=[removed_in_all[name] for name in names])


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part of the documents, order of the five filters and step, with what that step does.

    ``docs`` has ``doc_id``, ``text`` and the column ``part``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    Filter E drops a document whose text a smaller doc_id has too.  Of rows that
    share text and doc_id one passes it, and a NULL doc_id comes last.  A NULL part
    counts as the empty one, a document without labels as neither good nor toxic.
    An empty table gives no rows.

    Returned per part: documents ``kept`` after the step, ``removed`` by it, failing its
    filter but removed before (``redundant``), failing no other filter (``unique_fails``),
    good and toxic ones removed, and the filter's removals summed over all orders (``shapley``).
    """

    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return texts.map(failed_filters)

    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    checked = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed("text").alias("failed"),
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key"))
    label = [F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    facts = stored(checked.join(known, "doc_id", "left").select("text_key", "doc_id", "part", "failed", *label), "filter-facts")

    # Only the first document of a text passes filter E.  Every document adds the subsets without E that it
    # survives, and the first of each text those with E, so no join has to bring a crowd of copies together.
    words = F.array(*[F.lit(int(w)) for w in SURVIVAL_WORDS])
    as_repeat = words[F.col("failed").bitwiseOR(F.lit(REPEATED))]
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "part", "failed", "good", "toxic")
    first = facts.groupBy("text_key").agg(F.min(order).alias("first")).select("first.*")
    columns = ["part", "good", "toxic"]
    bits = facts.select(*columns, as_repeat.alias("word")).unionByName(first.select(*columns, words[F.col("failed")].bitwiseXOR(as_repeat).alias("word")))

    counted = bits.mapInPandas(_count_survivors, "part string, good boolean, toxic boolean, survivors array<long>")

    def total(name: str, rows: F.Column) -> F.Column:
        return F.array(*[F.coalesce(F.sum(F.when(rows, F.col("survivors")[s])), F.lit(0)) for s in range(32)]).alias(name)

    per_part = counted.groupBy("part").agg(total("every", F.lit(True)), total("good", F.col("good")), total("toxic", F.col("toxic")))
    figures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return per_part.mapInPandas(_all_orders, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in figures))
