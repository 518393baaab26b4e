"""Near-duplicate documents by SetSketch registers over word shingles.

One pass over the texts turns each document's shingle set into registers:
per register the smallest of the set's hashed exponential values, rounded down
on an exponential scale and truncated to one byte.  Registers of a union are
the maxima of the parts' registers, and two sets agree on a register about as
often as they share elements, so runs of registers ("bands") serve as join keys.

Documents with equal sets are folded into one class first.  Each comparison
passes two gates: the likelihood of the joint registers, then the exact
similarity of the full shingle sets.  Every class is first compared with the
lowest id that it shares a band key with.  Where this leaves the classes of a
key in different groups, all pairs of the key are compared in blocks, and each block
returns only links that join groups: at most one row per class, not per pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.llm.common import stored
from coverline.llm.components import connected_components

#: A pair at similarity 0.8 misses all 56 bands of 7 registers once in about two million times.
BANDS, ROWS = 56, 7
BASE = 1.125
#: Log-likelihood a pair may lose against its best estimate and still be checked exactly (about six standard errors).
SLACK = 18.0
_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_STEP = 512
#: Classes of a crowded band key are compared in blocks of up to about twice this many, with about twice this many shingles.
CHUNK, CHUNK_SHINGLES = 1500, 1_000_000


class _WordHashes(dict):
    """64-bit hash per word, remembered for the words of recent texts."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = _WordHashes()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``size`` words.

    Words are runs free of ASCII white space, with A-Z in lower case.  A text with
    fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed ^ np.uint64(size))


def registers(shingles: np.ndarray) -> bytes:
    """The set's registers, one byte each; an empty set has all zero."""
    if not len(shingles):
        return bytes(BANDS * ROWS)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(short), _STEP):
        np.minimum(lowest, (_MULTIPLIERS[:, None] * short[None, start : start + _STEP]).min(axis=1), out=lowest)
    value = -np.log1p(-(lowest + 0.5) / 2**32)
    return np.clip(np.floor(28 - np.log(value) / np.log(BASE)), 0, 255).astype(np.uint8).tobytes()


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``registers`` of every document."""

    @F.pandas_udf("n_shingles long, set_key binary, registers binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, shingle_words)
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), registers(shingles)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers"])

    return docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*")


def may_reach(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the registers of each pair of sets leave room for the similarity, by maximum likelihood.

    For sets of known sizes the chances that one register is larger, smaller or
    equal depend on the Jaccard similarity alone.
    """
    above, below = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    equal = left.shape[1] - above - below
    u = (n_left / (n_left + n_right))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]

    def chance(share: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(share, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p_above, p_below = chance(u - (1 - u) * grid), chance((1 - u) - u * grid)
    fit = above * np.log(p_above) + below * np.log(p_below) + equal * np.log(np.clip(1 - p_above - p_below, 1e-9, 1))
    fit = np.where(grid <= np.minimum(u, 1 - u) / np.maximum(u, 1 - u) + 0.01, fit, -np.inf)
    reached = grid[0] >= similarity - 1e-9
    return fit[:, reached].max(1) >= fit.max(1) - SLACK


def _plausible(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs of classes whose sizes and joint registers leave room for the similarity."""

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (a, b))
        return pd.Series(may_reach(left, right, n_a.to_numpy(float), n_b.to_numpy(float), similarity))

    side = lambda k: classes.select(F.col("id").alias(k), F.col("registers").alias(f"r_{k}"), F.col("n_shingles").alias(f"n_{k}"))
    near_sizes = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(similarity - 1e-9)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(near_sizes).where(likely("r_a", "r_b", "n_a", "n_b")).select("a", "b").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity (``100 * common >= percent * all``)."""
    side = lambda k: sets.select(F.col("id").alias(k), F.col("shingles").alias(f"s_{k}"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", common.alias("common"), (F.size("s_a") + F.size("s_b")).alias("sizes"))
        .where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent)
        .select("a", "b")
    )


def fewest_equal(similarity: float) -> int:
    """Equal registers below which a pair's chance to reach the similarity is as slim as ``SLACK`` allows."""
    n = BANDS * ROWS
    expected = min(1 + np.log1p(-(1 - similarity) * (BASE - 1) / BASE) / np.log(BASE), 1 - 1e-9)
    share = np.arange(1, n) / n
    loss = n * (share * np.log(share / expected) + (1 - share) * np.log((1 - share) / (1 - expected)))
    return int(np.argmax(loss <= SLACK)) + 1


def with_distant_partner(number: int, groups: np.ndarray, table: np.ndarray, fewest: int) -> np.ndarray:
    """Which classes of a block have a partner in another group whose registers leave room for a link.

    A pair that shares a band before ``number`` is left to that band.
    """
    found, step = np.zeros(len(groups), bool), max(1, 4096 // len(groups))
    for start in range(0, len(groups), step):
        part = slice(start, start + step)
        # Eight registers are added up side by side in one 64-bit number; no byte can pass 255.
        equal = (table[part, None] == table[None]).view(np.uint64).sum(2, keepdims=True).view(np.uint8).sum(2, dtype=np.int64)
        left, right = np.nonzero((equal >= fewest) & (groups[part, None] != groups))
        left = left + start
        fresh = ~(table[left, : number * ROWS] == table[right, : number * ROWS]).reshape(len(left), number, ROWS).all(2).any(1)
        found[left[fresh]] = True
    return found


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common.

    Elements that many sets hold are counted for all pairs at once by a matrix product,
    the others pair by pair, and those of a single set not at all.
    """
    m = len(sets)
    _, element, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(m), [len(x) for x in sets])
    order = np.argsort(element, kind="stable")
    owner, starts = owner[order], np.cumsum(holders) - holders
    common = np.zeros((m, m), np.int32)
    frequent = max(2, m // 16)
    for size in np.unique(holders[(holders > 1) & (holders < frequent)]):
        first = starts[holders == size]
        for k in range(0, len(first), 1 + 2**20 // size**2):
            held = owner[first[k : k + 1 + 2**20 // size**2, None] + np.arange(size)]
            np.add.at(common, (held[:, :, None], held[:, None, :]), 1)
    many = np.flatnonzero(holders >= frequent)
    for k in range(0, len(many), 2048):
        part = many[k : k + 2048]
        has = np.zeros((m, len(part)), np.float32)
        for column, e in enumerate(part):
            has[owner[starts[e] : starts[e] + holders[e]], column] = 1
        common += (has @ has.T).astype(np.int32)
    return common


def joining_links(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of different groups, as few as join all that the block's links connect."""
    common, sizes = common_counts(sets).astype(np.int64), np.array([len(x) for x in sets])
    linked = common * 100 >= (sizes[:, None] + sizes - common) * percent
    links, unseen = [], np.ones(len(ids), bool)
    for start in range(len(ids)):
        reached = [start] if unseen[start] else []
        unseen[start] = False
        for at in reached:
            further = np.flatnonzero(linked[at] & unseen)
            unseen[further] = False
            reached += further.tolist()
            links += [(int(ids[at]), int(ids[k])) for k in further if groups[k] != groups[at]]
    return links


def _blocks(rows: DataFrame, weight: str, columns: list[str]) -> DataFrame:
    """All pairs of a band key's rows (``band``, ``number``, ``id``) meet in a block of bounded size, with ``columns`` as the array ``m``.

    A key's rows are dealt into chunks by a hash, and every two chunks make a block.
    """
    chunks = rows.groupBy("band").agg(F.ceil(F.greatest(F.count("*") / CHUNK, F.sum(weight) / CHUNK_SHINGLES)).alias("chunks"))
    dealt = rows.join(chunks, "band").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda c: (c != F.col("chunk")) | (F.col("chunks") == 1))
    faced = dealt.withColumn("facing", F.explode(others))
    return faced.groupBy("band", "number", F.least("chunk", "facing").alias("i"), F.greatest("chunk", "facing").alias("j")).agg(
        F.collect_list(F.struct(*columns)).alias("m"))


def _joining_links(members: DataFrame, classes: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join different groups within the band keys of ``members``."""
    fewest = fewest_equal(percent / 100)

    @F.pandas_udf("array<struct<id:long,label:long>>")
    def apart(number: pd.Series, ids: pd.Series, labels: pd.Series, sketches: pd.Series) -> pd.Series:
        rows = []
        for k, i, g, r in zip(number, ids, labels, sketches):
            kept = with_distant_partner(k, g, np.frombuffer(b"".join(r), np.uint8).reshape(len(i), -1), fewest)
            rows.append([{"id": a, "label": b} for a, b in zip(i[kept].tolist(), g[kept].tolist())])
        return pd.Series(rows)

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def joined(blocks: pa.Array) -> pa.Array:
        # The sets are views of the batch: a task's blocks hold the sets of many documents.
        ids, labels, shingles = blocks.values.flatten()
        ids, labels, values, ends = ids.to_numpy(), labels.to_numpy(), shingles.values.to_numpy(), shingles.offsets.to_numpy()
        links = []
        for start, stop in zip(blocks.offsets.to_pylist(), blocks.offsets.to_pylist()[1:]):
            sets = [values[ends[k] : ends[k + 1]] for k in range(start, stop)]
            links.append([{"a": min(x), "b": max(x)} for x in joining_links(ids[start:stop], labels[start:stop], sets, percent)])
        return pa.array(links, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    labelled = members.join(groups.select("id", "component"), "id", "left").select("id", "band", "number", F.coalesce("component", "id").alias("label"))
    mixed = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    sketched = labelled.join(mixed, "band").join(classes.select("id", "registers"), "id").withColumn("weight", F.lit(1))
    waiting = _blocks(sketched, "weight", ["id", "label", "registers"]).select("band", "number", F.inline(apart("number", "m.id", "m.label", "m.registers")))
    waiting = stored(waiting.distinct(), "waiting").join(sets, "id").withColumn("weight", F.size("shingles"))
    return _blocks(waiting, "weight", ["id", "label", "shingles"]).select(F.inline(joined("m")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id`` long, ``text``) linked by Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of the group) and ``kept`` (whether this document is that one).
    Documents without words link with nothing.  Rows that share a doc_id belong to
    one group.  A NULL doc_id belongs to no group: its component is NULL and it is kept.
    """
    similarity = percent / 100
    sketches = stored(sketch(docs, shingle_words), "sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                                                   F.first("registers").alias("registers")), "classes")

    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("registers", k * ROWS + 1, ROWS)) for k in range(BANDS)])
    rows = classes.select("id", F.posexplode(bands).alias("number", "band"))
    crowded = rows.groupBy("band").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest < highest")
    members = stored(rows.join(crowded.drop("highest"), "band"), "members")

    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, shingle_words).view(np.int64) for t in texts])

    lowest = members.groupBy(F.col("id").alias("b")).agg(F.min("lowest").alias("a")).where("a < b")
    near = members.select("id").distinct().hint("merge")  # grows with the documents, so it is never broadcast
    sets = stored(docs.select(F.col("doc_id").alias("id"), "text").join(near, "id", "left_semi").select("id", hashed("text").alias("shingles")), "sets")
    links = stored(_linked(_plausible(lowest, classes, similarity), sets, percent), "links")
    more = stored(_joining_links(members, classes, sets, connected_components(links), percent), "links")
    groups = connected_components(links.union(more))

    roots = classes.select("set_key", "id").join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("root"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates: of each group the smallest doc_id stays, once, and so does every row without an id."""
    groups = near_duplicate_groups(docs, shingle_words, percent)
    dropped = groups.where("NOT kept").select("doc_id").distinct().hint("merge")  # grows with the documents
    # The join leaves equal ids side by side, so dropping repeated rows moves nothing.
    once = docs.where("doc_id IS NOT NULL").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return once.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
