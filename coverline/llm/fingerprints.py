"""Document fingerprints as invertible Bloom lookup tables over passage digests.

A text is cut into passages: at line ends, and within a line at places its own
bytes choose, so an edit changes the passages it touches and no others.  A
fingerprint holds the passages' digests summed into a few cells.  Subtracting two
fingerprints cancels what the texts share; peeling cells that hold a single digest
recovers the differing ones.  When too many differ for the cells, larger tables are
built until the peeling ends clean.  All texts of a batch are worked on together.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of a stored fingerprint, in three parts; a digest adds to one cell of each part.
CELLS = 12
_ODD = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))
#: Bytes of text per group of neighbouring documents, and pairs compared in one go.
GROUP_BYTES, _PAIRS = 16 * 2**20, 1_000
#: Groups cut from one quantile sketch; more are cut in two steps.
FIRST_CUTS = 1_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    return x ^ (x >> np.uint64(29))


@dataclass
class Passages:
    """Distinct passage digests of several texts: ``digest[k]`` belongs to text ``owner[k]``, in order of owner."""

    owner: np.ndarray
    digest: np.ndarray
    n: int

    def take(self, texts: np.ndarray) -> Passages:
        """The passages of the given texts, numbered anew in that order."""
        starts, ends = np.searchsorted(self.owner, texts), np.searchsorted(self.owner, texts, side="right")
        sizes = ends - starts
        at = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum()) if len(texts) else np.empty(0, np.int64)
        return Passages(np.repeat(np.arange(len(texts)), sizes), self.digest[at], len(texts))

    def sizes(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.n)


def _digests(texts: Sequence[str]) -> Passages:
    encoded = [t.encode("utf-8", "replace") for t in texts]
    lengths = np.array([len(b) for b in encoded], np.int64)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    if not len(data):
        return Passages(np.empty(0, np.int64), np.empty(0, np.uint64), len(texts))
    ends = np.cumsum(lengths)
    cut = data == 10
    if len(data) >= 8:
        last_eight = np.ndarray((len(data) - 7,), np.uint64, np.ascontiguousarray(data), strides=(1,))
        cut[7:] |= (last_eight * _ODD[0]) >> np.uint64(59) == 0
        opening = (ends - lengths)[:, None] + np.arange(7)  # fewer than eight bytes of its own text stand before these
        inside = opening < ends[:, None]
        opening = opening[inside]
        cut[opening] = data[opening] == 10
    cut[ends[lengths > 0] - 1] = True
    stops = np.flatnonzero(cut) + 1
    starts = np.append(0, stops[:-1])
    sizes = stops - starts
    powers = np.cumprod(np.full(int(sizes.max()), _ODD[1]))
    sums = np.add.reduceat((data + np.uint64(1)) * powers[np.arange(len(data)) - np.repeat(starts, sizes)], starts)
    digest = _mix(sums ^ sizes.astype(np.uint64))
    owner = np.searchsorted(ends, starts, side="right")
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    first = np.append(True, (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1]))
    return Passages(owner[first], digest[first], len(texts))


def passages(texts: Sequence[str], portion: int = 2_000_000) -> Passages:
    """Passage digests of whole texts; empty texts have none."""
    parts, start, length = [], 0, 0
    for k, text in enumerate(texts):
        length += len(text)
        if length > portion or k == len(texts) - 1:
            part = _digests(texts[start : k + 1])
            parts.append((part.owner + start, part.digest))
            start, length = k + 1, 0
    owner, digest = (np.concatenate(p) for p in zip(*parts)) if parts else (np.empty(0, np.int64), np.empty(0, np.uint64))
    return Passages(owner, digest, len(texts))


def _places(owner: np.ndarray, digest: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest in the row of tables."""
    third = cells // 3
    salted = [_mix(digest * _ODD[k] + np.uint64(cells)) % np.uint64(third) for k in range(3)]
    return np.concatenate([owner * cells + k * third + s.astype(np.int64) for k, s in enumerate(salted)])


class Tables:
    """One table of ``cells`` cells per text: digest counts, and xors of the digests and of their check values."""

    def __init__(self, held: Passages, cells: int) -> None:
        self.cells, self.n = cells, held.n
        self.counts = np.zeros(held.n * cells, np.int64)
        self.keys, self.checks = np.zeros(held.n * cells, np.uint64), np.zeros(held.n * cells, np.uint64)
        self.add(held.owner, held.digest, np.ones(len(held.digest), np.int64))

    def add(self, owner: np.ndarray, digest: np.ndarray, sign: np.ndarray) -> None:
        at = _places(owner, digest, self.cells)
        np.add.at(self.counts, at, np.tile(sign, 3))
        np.bitwise_xor.at(self.keys, at, np.tile(digest, 3))
        np.bitwise_xor.at(self.checks, at, np.tile(_mix(digest), 3))

    def subtract(self, other: Tables) -> None:
        self.counts -= other.counts
        self.keys ^= other.keys
        self.checks ^= other.checks

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(owner, digest) of every digest that comes free, and which texts' tables ended empty."""
        owners, digests = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        look = np.arange(len(self.counts))
        while True:
            pure = look[(np.abs(self.counts[look]) == 1) & (self.checks[look] == _mix(self.keys[look]))]
            if not len(pure):
                break
            owner, digest = pure // self.cells, self.keys[pure]
            once = np.unique(digest ^ _mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
            owner, digest, sign = owner[once], digest[once], -self.counts[pure[once]]
            self.add(owner, digest, sign)
            owners.append(owner)
            digests.append(digest)
            look = np.unique(_places(owner, digest, self.cells))
        empty = ~((self.counts != 0) | (self.keys != 0)).reshape(self.n, self.cells).any(1)
        return np.concatenate(owners), np.concatenate(digests), empty

    def texts(self) -> list[str]:
        """Each table as a string: per cell the count, the digests' xor and the checks' xor."""
        packed = np.empty(len(self.counts), [("n", "<u2"), ("key", "<u8"), ("check", "<u4")])
        packed["n"], packed["key"], packed["check"] = self.counts, self.keys, self.checks
        data, step = packed.tobytes(), packed.itemsize * self.cells
        return [b64encode(data[k * step : (k + 1) * step]).decode() for k in range(self.n)]


def differing(left: Passages, right: Passages) -> tuple[np.ndarray, np.ndarray]:
    """(pair, digest) of every passage held by just one text of a pair; pair k is text k of both sides."""
    pairs, digests, cells = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], CELLS
    open_pairs = np.arange(left.n)
    while len(open_pairs):
        table = Tables(left.take(open_pairs), cells)
        table.subtract(Tables(right.take(open_pairs), cells))
        owner, digest, clean = table.peel()
        kept = clean[owner]
        pairs.append(open_pairs[owner[kept]])
        digests.append(digest[kept])
        open_pairs, cells = open_pairs[~clean], cells * 4
    return np.concatenate(pairs), np.concatenate(digests)


def likeness(left: Passages, right: Passages) -> np.ndarray:
    """Share of passages that both texts of a pair hold, from their peeled differences; two empty texts are alike."""
    found = np.empty(left.n)
    for start in range(0, left.n, _PAIRS):
        some = np.arange(start, min(start + _PAIRS, left.n))
        a, b = left.take(some), right.take(some)
        apart = np.bincount(differing(a, b)[0], minlength=len(some))
        total = a.sizes() + b.sizes()
        found[some] = np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0)
    return found


def _limits(rows: DataFrame, parts: int) -> list[int]:
    """Values of ``order`` that cut the rows into about ``parts`` groups of equal size.

    Groups beyond ``FIRST_CUTS`` are cut in two steps, since one quantile sketch can't tell apart as many.
    """

    def cut(of: DataFrame, n: int) -> DataFrame:
        return of.groupBy("range").agg(F.percentile_approx("order", [k / n for k in range(1, n + 1)], 20 * n).alias("cuts"))

    first = [x for r in cut(rows.select("order", F.lit(0).alias("range")), min(parts, FIRST_CUTS)).collect() for x in r["cuts"]]
    if parts <= FIRST_CUTS:
        return first
    ranged = rows.select("order", _place_in(np.unique(np.array(first, np.int64)))("order").alias("range"))
    return first + [x for r in cut(ranged, -(-parts // FIRST_CUTS)).collect() for x in r["cuts"]]


def _place_in(limits: np.ndarray):
    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, values.to_numpy(), side="left").astype(np.int32))

    return place


def _with_next(docs: DataFrame) -> DataFrame:
    """Documents in groups (``part``) of neighbouring ids, each group with a copy (``lent``) of the document that follows its last.

    Every limit between groups is the highest id of the group below it, so a row tells by itself
    whether the group above needs it too.  The highest of all follows the lowest.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select("doc_id", "text", order.alias("order"))
    total, highest = rows.agg(F.sum(F.octet_length("text")), F.max("order")).first()
    limits = np.unique(np.array([*_limits(rows, int((total or 0) // GROUP_BYTES) + 1), highest or 0], np.int64))

    @F.pandas_udf("boolean")
    def is_limit(values: pd.Series) -> pd.Series:
        return pd.Series(np.isin(values.to_numpy(), limits))

    placed = rows.select("*", _place_in(limits)("order").alias("own"), is_limit("order").alias("last"))
    group = lambda part, lent: F.struct(part.alias("part"), F.lit(lent).alias("lent"))
    own, above = group(F.col("own"), False), group((F.col("own") + 1) % len(limits), True)
    return placed.select("doc_id", "text", "order", F.inline(F.when(F.col("last"), F.array(own, above)).otherwise(F.array(own))))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version, and compare.

    The edited text has its last third (rounded down, in code points) replaced by as
    many first characters of the next document in descending doc_id; the first follows the
    last, NULL ids come last and equal ids follow each other by text.  NULL texts count as empty.
    """
    rows = _with_next(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(text=group["text"].fillna("")).sort_values(["lent", "order", "text"], ascending=[True, False, True], kind="stable")
        own = group[~group["lent"]]
        texts = group["text"].tolist()[: len(own) + 1]
        edited = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for t, after in zip(texts, texts[1:])]
        held, changed = passages(texts), passages(edited)
        some = np.arange(len(own))
        mine = held.take(some)
        return pd.DataFrame({
            "doc_id": own["doc_id"], "n_chars": [len(t) for t in texts[:-1]], "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
            "fingerprint": Tables(mine, CELLS).texts(), "edited_fingerprint": Tables(changed, CELLS).texts(),
            "near_edited": likeness(mine, changed), "near_next": likeness(mine, held.take(some + 1)),
        })

    schema = f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.groupBy("part").applyInPandas(compare, schema)
