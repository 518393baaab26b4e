"""Remove byte strings of a given length that occur more than once across documents.

Every window of ``SPAN`` bytes is filed under an anchor: the 64-byte string in it with
the smallest hash.  Equal windows have equal anchors, so only stretches around an
anchor seen twice can repeat.  Stretches that are equal as a whole are settled by
counting.  The rest meet the others of their anchor in one task, where their right and
left surroundings are put in suffix-array order by a deep-shallow sort: array sorting on
the first bytes, then a blind trie for the groups that still tie.  The common prefixes
of neighbours in both orders tell exactly which windows occur twice.  An anchor with more
stretches than a task should hold, such as one in a very common passage, is never
gathered: its windows are counted by their hashes, wherever they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.llm.common import stored

SPAN, GRAM = 200, 64
_REST = SPAN - GRAM
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(24)
#: Windows looked at in one go; their places must fit in 24 bits.
_STEP = 2**22
#: Different stretches of one anchor that a task may sort (about 7 MB); beyond it their windows are counted.
CROWD = 20_000
#: Neighbouring windows whose common part is counted before they are.
_BLOCK = 12


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, anchor place, first window, last window) for each run of windows with one anchor."""
    parts = [_anchors(data[start : start + _STEP + SPAN - 1], start) for start in range(0, max(len(data) - SPAN + 1, 0), _STEP)]
    return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.empty(0, np.int64),) * 4


def _anchors(data: bytes, start: int) -> tuple[np.ndarray, ...]:
    words = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,))
    hashes = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(0, GRAM, 8):
        hashes = (hashes ^ words[k : k + len(hashes)]) * _ODD
        hashes ^= hashes >> np.uint64(31)
    # The smallest of every _REST + 1 neighbours, the leftmost among equals, from running minima of blocks.
    width, windows = _REST + 1, len(data) - SPAN + 1
    ranked = (hashes >> _PLACE << _PLACE) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.append(ranked, np.full(-len(ranked) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    ahead, behind = np.minimum.accumulate(blocks, 1).ravel(), np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    place = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & np.uint64(2**24 - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    at = place[first]
    return hashes[at].view(np.int64), at + start, first + start, np.append(first[1:], windows) - 1 + start


def _common(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorted order of the strings and each one's common prefix with its predecessor (0 for the first).

    A blind trie: nodes know only the depth at which strings part.  A string walks down by
    single bytes, is compared once with the leaf it reaches, and joins at the depth found.
    """
    byte = lambda s, depth: s[depth] if depth < len(s) else -1
    root: list = [0]  # a leaf: numbers of equal strings; an inner node: (depth, children by byte)
    for k, s in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, tuple):
            node = node[1].get(byte(s, node[0])) or next(iter(node[1].values()))
        other = strings[node[0]]
        depth = _common(s, other)
        if depth == len(s) == len(other):
            node.append(k)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][byte(s, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][byte(s, depth)] = [k]
            continue
        parted = (depth, {byte(other, depth): node, byte(s, depth): [k]})
        if above is None:
            root = parted
        else:
            above[1][byte(s, above[0])] = parted
    order, shared, waiting = [], [], [(root, 0)]
    while waiting:
        node, depth = waiting.pop()
        if isinstance(node, tuple):
            children = [node[1][c] for c in sorted(node[1])]
            waiting.extend((child, node[0]) for child in reversed(children[1:]))
            waiting.append((children[0], depth))
        else:
            order.extend(node)
            shared.extend([depth, *[len(strings[node[0]])] * (len(node) - 1)])
    return order, shared


def deep_shallow_order(group: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and string, and each string's common prefix with its predecessor (-1 at a new group)."""
    words = np.frombuffer(b"".join(s[:16].ljust(16, b"\0") for s in strings), ">u8").reshape(-1, 2).astype(np.uint64)
    order = np.lexsort((words[:, 1], words[:, 0], group))
    same_group = group[order][1:] == group[order][:-1]
    tied = same_group & (words[order][1:] == words[order][:-1]).all(1)
    shared = np.full(len(order), -1)
    for k in np.flatnonzero(same_group & ~tied) + 1:
        shared[k] = _common(strings[order[k - 1]], strings[order[k]])
    starts = np.flatnonzero(np.append(True, ~tied))
    for a, b in zip(starts, np.append(starts[1:], len(order))):
        if b - a > 1:
            some = order[a:b].copy()
            inner, common = trie_order([strings[k] for k in some])
            order[a:b], shared[a + 1 : b] = some[inner], common[1:]
            for k in (a, b):  # the neighbours outside the tie may have changed
                if 0 < k < len(order) and same_group[k - 1]:
                    shared[k] = _common(strings[order[k - 1]], strings[order[k]])
    return order, shared


def repeated_windows(anchor: np.ndarray, place: np.ndarray, stretches: list[bytes]) -> np.ndarray:
    """For distinct stretches with an anchor at ``place``: whether each window start is in another stretch too.

    A window reaching ``left`` bytes before the anchor repeats if some other stretch of the anchor
    agrees on those bytes and on the rest after the anchor.
    """
    n = len(stretches)
    repeated = np.zeros((n, _REST + 1), bool)
    sides = []
    for strings in ([s[p + GRAM :] for s, p in zip(stretches, place)], [s[:p][::-1] for s, p in zip(stretches, place)]):
        order, shared = deep_shallow_order(anchor, strings)
        sides.append((order, shared))
    windows = np.array([len(s) - SPAN + 1 for s in stretches])
    for left in range(_REST + 1):
        alike = []
        for (order, shared), depth in zip(sides, (_REST - left, left)):
            number = np.empty(n, np.int64)
            number[order] = np.cumsum(shared < depth)
            alike.append(number)
        at = place - left
        some = np.flatnonzero((at >= 0) & (at < windows))
        both = alike[0][some] * (n + 1) + alike[1][some]
        _, which, count = np.unique(both, return_inverse=True, return_counts=True)
        repeated[some, at[some]] = count[which] > 1
    return repeated


def _runs(marked: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of each run of marked places."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])]


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated windows of stretches that arrive in order of their anchor, one block of whole anchors after another."""

    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        marked = repeated_windows(rows["anchor"].to_numpy(), rows["place"].to_numpy(), rows["bytes"].tolist())
        found = [[{"first": a, "last": b} for a, b in _runs(row)] for row in marked]
        return pd.DataFrame({"anchor": rows["anchor"], "stretch": rows["stretch"], "runs": found})

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = held["anchor"].iloc[-1] if len(held) else None
        if len(held) > 5_000 and held["anchor"].iloc[0] != last:
            whole = held["anchor"] != last
            yield settled(held[whole])
            held = held[~whole]
    if held is not None and len(held):
        yield settled(held)


def _count_windows(stretches: DataFrame) -> DataFrame:
    """What ``_settle`` returns, for stretches (``anchor``, ``stretch``, ``place``, ``bytes``) of anchors that no task could hold.

    A window is named by the number of bytes before its anchor.  If no other stretch has the
    part common to a block of neighbouring windows, none of them repeats; the others are counted one by one.
    Every group is a count, combined before the shuffle, so its size does not matter.
    """
    lefts = F.sequence(F.greatest(F.lit(0), F.col("place") + SPAN - F.length("bytes")), F.least(F.lit(_REST), F.col("place")))
    block = lambda left: F.floor(left / _BLOCK).cast("int")

    def alone(parts: Column, start, length: int, rows: DataFrame, name: str) -> DataFrame:
        named = F.transform(parts, lambda k: F.struct(k.alias("part"), F.xxhash64(F.substr("bytes", F.col("place") - start(k) + 1, F.lit(length))).alias("hash")))
        counted = rows.select("anchor", "stretch", F.explode(named).alias("p")).groupBy("anchor", "p.part", "p.hash").agg(F.count("*").alias("n"), F.min("stretch").alias("stretch"))
        sole = counted.where("n = 1").groupBy("anchor", "stretch").agg(F.collect_set("part").alias(name))
        return rows.join(sole, ["anchor", "stretch"], "left").withColumn(name, F.coalesce(name, F.array().cast("array<int>")))

    blocks = stored(alone(F.array_distinct(F.transform(lefts, block)), lambda k: k * _BLOCK, SPAN - _BLOCK + 1, stretches, "sole_blocks"), "blocks")
    shared = F.filter(lefts, lambda left: ~F.array_contains("sole_blocks", block(left)))
    windows = alone(shared, lambda left: left, SPAN, blocks, "sole_windows")
    starts = F.array_sort(F.transform(F.array_except(shared, "sole_windows"), lambda left: F.col("place") - left))
    edge = lambda step: F.filter("starts", lambda at: ~F.array_contains("starts", at + step))
    return windows.select("anchor", "stretch", starts.alias("starts")).select(
        "anchor", "stretch", F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last")).cast("array<struct<first:int,last:int>>").alias("runs"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Per distinct text that holds repeats: ``key``, ``n_bytes``, ``text`` and ``windows``, the (first, last) runs of
    window starts whose ``SPAN`` bytes also start elsewhere.

    ``key`` is ``xxhash64`` of the text; with the byte count it names a text.  NULL and shorter texts hold none.
    """

    @F.pandas_udf("array<struct<anchor:long,stretch:long,place:int,first:int,last:int>>")
    def filed(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            data = text.encode("utf-8", "replace")
            rows.append([{"anchor": h, "stretch": xxhash.xxh3_64_intdigest(data[a : b + SPAN]) - 2**63, "place": p - a, "first": a, "last": b}
                         for h, p, a, b in zip(*(x.tolist() for x in anchors(data)))])
        return pd.Series(rows)

    long_enough = docs.where(F.octet_length("text") >= SPAN)
    key = [F.xxhash64("text").alias("key"), F.octet_length("text").alias("n_bytes")]
    every = long_enough.select(*key, F.explode(filed("text")).alias("a")).select("key", "n_bytes", "a.*")
    shared = stored(every.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    places = stored(every.join(shared.hint("merge"), "anchor", "left_semi").groupBy("key", "n_bytes", "anchor", "stretch", "place", "first", "last").count(), "places")

    stretches = places.groupBy("anchor", "stretch").agg(F.sum("count").alias("n"), F.min(F.struct("key", "n_bytes", "place", "first", "last")).alias("sample"))
    stretches = stored(stretches, "stretches")
    doubtful = stretches.groupBy("anchor").agg(F.min("n").alias("least"), (F.count("*") > CROWD).alias("crowded")).where("least = 1")
    doubtful = stored(doubtful.select("anchor", "crowded"), "doubtful")
    wanted = stretches.join(doubtful, "anchor").select("anchor", "stretch", "sample.*", "crowded")
    touched = places.select("key", "n_bytes").distinct().hint("merge")
    texts = stored(long_enough.select(*key, "text").join(touched, ["key", "n_bytes"], "left_semi").dropDuplicates(["key", "n_bytes"]), "texts")
    taken = wanted.join(texts, ["key", "n_bytes"]).select(
        "anchor", "stretch", "place", F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("last") - F.col("first") + SPAN).alias("bytes"), "crowded")
    sorted_ = taken.where("NOT crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    settled = sorted_.mapInPandas(_settle, "anchor long, stretch long, runs array<struct<first:int,last:int>>")
    if not doubtful.where("crowded").isEmpty():
        settled = settled.unionByName(_count_windows(stored(taken.where("crowded").drop("crowded"), "crowded")))

    whole = stretches.where("n > 1").select("anchor", "stretch", F.lit(None).cast("array<struct<first:int,last:int>>").alias("runs"))
    known = whole.unionByName(settled.join(stretches.where("n = 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi"))
    runs = F.when(F.col("runs").isNull(), F.array(F.struct("first", "last"))).otherwise(
        F.transform("runs", lambda r: F.struct((r["first"] + F.col("first")).alias("first"), (r["last"] + F.col("first")).alias("last"))))
    spans = places.join(known, ["anchor", "stretch"]).select("key", "n_bytes", F.explode(runs).alias("run"))
    return texts.join(spans.groupBy("key", "n_bytes").agg(F.sort_array(F.collect_list("run")).alias("windows")), ["key", "n_bytes"])


def cut(data: bytes, windows: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes left when all windows starting in the sorted runs are removed, the number removed, and the runs removed."""
    kept, at, runs, removed = [], 0, 0, 0
    for first, last in windows:
        if first > at or not runs:
            kept.append(data[at:first])
            runs, at = runs + 1, first
        end = max(at, last + SPAN)
        removed, at = removed + end - at, end
    return b"".join([*kept, data[at:]]), removed, runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document without its repeated strings.

    All is judged on the input; matches never cross documents; NULL texts count as empty.
    """

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def removed(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = [cut(t.encode("utf-8", "replace"), [(w["first"], w["last"]) for w in some]) for t, some in zip(texts, windows)]
        return pd.DataFrame([(n, k, hashlib.sha256(left).hexdigest()) for left, n, k in rows], columns=["n_removed", "n_spans", "kept_sha256"])

    found = find_repeats(docs).select("key", "n_bytes", removed("text", "windows").alias("r"))
    text = F.coalesce("text", F.lit(""))
    all_docs = docs.select("doc_id", F.xxhash64(text).alias("key"), F.octet_length(text).alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    return all_docs.join(found, ["key", "n_bytes"], "left").select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), F.coalesce("r.n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("r.n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("r.kept_sha256", "sha256").alias("kept_sha256"))
