"""Compress vectors to one byte per part: the number of the nearest entry in that part's codebook.

Codebooks are learned by rounds of assigning every part to its nearest entry and
moving each entry to the mean of its parts, all in whole numbers, so the result
doesn't depend on how the rows are spread over tasks.  Only the codebooks and
the sums per entry, whose size the settings fix, reach the driver.

The nearest entry is found by slicing: per dimension the entries are sorted by
their coordinate, and a prefix mask tells which entries come before each place.
All entries within a radius in one dimension are the difference of two prefix
masks, and the masks of all dimensions ANDed leave the entries worth measuring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverline.llm.common import stored

#: Components are held as whole multiples of 1 / SCALE.
SCALE = 4096
#: Components beyond this are cut to it, so that squared distances fit 64 bits for up to 1,024 dimensions.
LARGEST = 8192


class Codebook:
    """Up to 64 entries of one part, searchable by coordinate slices."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        apart = gaps[gaps > 0]
        #: Half the way between the closest entries, or more: most points have an entry that near.
        self.radius = int(np.sqrt(np.median(apart)) / 2) + 1 if len(apart) else 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per point, the mask of entries no further than its radius in any dimension."""
        mask = np.full(len(points), 2**64 - 1, np.uint64)
        for d in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            mask &= self.before[high, d] ^ self.before[low, d]
        return mask

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point (ties: the lowest number) and its squared distance.

        A point is settled once its best entry lies within the radius searched, since
        no entry outside can then be nearer.  Otherwise the search is repeated out
        to the best entry found, or twice as far if there is none.
        """
        code, best = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        left, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(left):
            mask = self.within(points[left], radius)
            for k, entry in enumerate(self.entries):
                rows = left[(mask >> np.uint64(k)) & np.uint64(1) == 1]
                distance = ((points[rows] - entry) ** 2).sum(1)
                nearer = (distance < best[rows]) | ((distance == best[rows]) & (k < code[rows]))
                code[rows[nearer]], best[rows[nearer]] = k, distance[nearer]
            open_ = best[left] > radius.astype(float) ** 2
            found = mask != 0
            wider = np.where(found, np.sqrt(best[left].astype(float)).astype(np.int64) + 1, 2 * radius)
            left, radius = left[open_], wider[open_]
        return code, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _part_sums(vectors: DataFrame, books: list[Codebook]) -> list[tuple]:
    """(part, entry, position, sum, count) over all parts nearest to each entry."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, most = books[0].entries.shape[1], len(books[0].entries)
        sums, counts = np.zeros((len(books), most, width), np.int64), np.zeros((len(books), most), np.int64)
        for batch in batches:
            parts = _matrix(batch.column("vector")).reshape(batch.num_rows, len(books), width)
            for p, book in enumerate(books):
                code, _ = book.nearest(parts[:, p])
                counts[p] += np.bincount(code, minlength=most)
                np.add.at(sums[p], code, parts[:, p])
        part, entry, position = np.indices(sums.shape).reshape(3, -1)
        columns = [part, entry, position, sums.ravel(), np.repeat(counts.ravel(), width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "position", "total", "n"])

    sums = vectors.select("vector").mapInArrow(summed, "part long, entry long, position long, total long, n long")
    return sums.groupBy("part", "entry", "position").agg(F.sum("total"), F.sum("n")).where("sum(n) > 0").collect()


def learn_codebooks(vectors: DataFrame, n_parts: int, n_entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, position) that start from the vectors with the smallest ids; unused entries stay as they are."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(n_entries).collect()
    if not first:
        return np.empty((n_parts, 0, 0), np.int64)
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), n_parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for part, entry, position, total, n in _part_sums(vectors, [Codebook(b) for b in books]):
            books[part, entry, position] = total // n
    return books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def whole_vectors(rows: DataFrame, vector: str, n_parts: int, keep: list[str]) -> DataFrame:
    """Stored vectors as whole multiples of 1 / SCALE, rounded down.

    Vectors that are NULL or hold a NULL, NaN or infinite component are left out, as are
    those that don't divide into ``n_parts`` or differ in length from the one with the smallest id.
    """
    value = F.col(vector)
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(value) > 0) & (F.size(value) % n_parts == 0)
    whole = F.transform(value, lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(float(LARGEST))), F.lit(float(-LARGEST))) * SCALE).cast("int"))
    usable_rows = rows.where(usable)
    length = usable_rows.agg(F.min_by(F.size(value), F.struct(F.col("vec_id").isNull(), "vec_id", value))).first()[0]
    return stored(usable_rows.where(F.size(value) == F.lit(length)).select("vec_id", *keep, whole.alias("vector")), "vectors")


def compress_vectors(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors prepared by :func:`whole_vectors`, and the codebooks that decode them.

    The vector column gives way to ``codes`` (one entry number per part, each below
    64) and ``error`` (squared distance between vector and decoded vector, in
    units of 1 / SCALE squared).  Every row keeps its other columns; repeated ids are rows like any other.
    """
    if not 0 < n_entries <= 64:
        raise ValueError("a codebook holds 1 to 64 entries")
    books = learn_codebooks(vectors, n_parts, n_entries, rounds)
    searchable = [Codebook(b) for b in books] if books.size else []

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch.column("vector")).reshape(batch.num_rows, n_parts, -1)
            found = [book.nearest(parts[:, p]) for p, book in enumerate(searchable)]
            codes = np.stack([code for code, _ in found], 1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, n_parts), pa.int32()), pa.array(codes.ravel()))
            kept = [c for c in batch.schema.names if c != "vector"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), lists, pa.array(sum(error for _, error in found))], [*kept, "codes", "error"])

    schema = vectors.drop("vector").schema.add("codes", T.ArrayType(T.IntegerType())).add("error", T.LongType())
    return vectors.mapInArrow(coded, schema), books
