"""Find benchmark items copied, edited or paraphrased inside training documents.

Each item contributes its rarest word n-grams as seeds, judged by how often
their words occur in the whole corpus, so a leaked item does not make its own
seeds common.  For heavily edited copies there are weaker seeds, two words with any
word between them, of which several must lie in line.  A document is aligned with an item only where
it holds its seeds; Smith-Waterman alignment over words then scores that stretch, which
tolerates replaced, missing and added words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 3
#: One pair with a gap in this many words of an item must lie in line; with every third word replaced, one in three does.
PAIRS_IN_LINE = 8
#: Benchmark text handled in one go; a larger benchmark is worked through in blocks of about this size.
BLOCK_BYTES = 8 * 2**20
MATCH, MISS, GAP = 2, -1, 1
#: Least alignment score of an item: five words in order with another one among them.  An item too short for that counts only whole.
LEAST_SCORE = 5 * MATCH + MISS
_TO_SPACE = bytes(32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" or c < 32 else c for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; NULL has none."""
    return (text or "").lower().encode("utf-8", "replace").translate(_TO_SPACE).split()


@dataclass
class Item:
    item_id: object
    words: list[bytes]


def count_words(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of a bounded vocabulary occurs in all documents, and under ``b''`` all words."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text)
                counts.update(filter(vocabulary.__contains__, words))
                counts[b""] += len(words)
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}, columns=["word", "n"])

    sums = docs.select("text").mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in sums.toLocalIterator()}


def rare_seeds(items: list[Item], counts: dict[bytes, int]) -> dict[bytes, list[tuple[tuple[bytes, ...], int, int, int]]]:
    """The rarer half of each item's n-grams, keyed by the rarest word in each.

    Every entry is (n-gram, place of the key word in it, item number, place of the n-gram in the item).
    """
    seeds = defaultdict(list)
    rarity = lambda gram: (sum(math.log(counts.get(w, 0) + 1) for w in gram), gram)
    for number, item in enumerate(items):
        size = min(SEED_WORDS, len(item.words))
        grams = [(tuple(item.words[i : i + size]), i) for i in range(len(item.words) - size + 1)]
        grams.sort(key=lambda g: (rarity(g[0]), g[1]))
        for gram, at in grams[: (len(grams) + 1) // 2]:
            key = min(range(size), key=lambda k: (counts.get(gram[k], 0), k))
            seeds[gram[key]].append((gram, key, number, at))
    return dict(seeds)


def gapped_seeds(items: list[Item]) -> dict[tuple[bytes, bytes], list[tuple[int, int]]]:
    """All pairs of an item's words with one word between them, with (item number, place of the first word) for each."""
    seeds = defaultdict(list)
    for number, item in enumerate(items):
        for at, pair in enumerate(zip(item.words, item.words[2:])):
            seeds[pair].append((number, at))
    return dict(seeds)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word-number sequences: its score and the passage position where it ends."""
    steps = np.arange(len(passage) + 1) * GAP
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        cell = np.maximum(row - GAP, 0)
        np.maximum(cell[1:], row[:-1] + np.where(passage == word, MATCH, MISS), out=cell[1:])
        row = np.maximum.accumulate(cell + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def find_items(words: list[bytes], items: list[Item], seeds: dict, gapped: dict, least: float) -> list[tuple[int, float, int, int]]:
    """(item number, score, first word, end word) of every item found in a document's words, once per item."""
    stretches, in_line = defaultdict(list), defaultdict(int)
    for at, pair in enumerate(zip(words, words[2:])):
        if pair in gapped:
            for number, place in gapped[pair]:
                # Pairs of one copy start it at the same word, as long as no word was added or left out between them.
                in_line[number, at - place] += 1
    for (number, first), count in in_line.items():
        length = len(items[number].words)
        if count >= max(2, length // PAIRS_IN_LINE):
            stretches[number].append((first - length // 2, first + length + length // 2))
    for at, word in enumerate(words):
        for gram, key, number, place in seeds.get(word, ()):
            first = at - key
            if first >= 0 and tuple(words[first : first + len(gram)]) == gram:
                length = len(items[number].words)
                stretches[number].append((first - place - length // 2, first - place + length + length // 2))
    found = []
    for number, spans in stretches.items():
        item, best = items[number].words, (0.0, 0, 0)
        numbers = {w: k for k, w in enumerate(dict.fromkeys(item))}
        coded = np.array([numbers[w] for w in item])
        merged = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        for start, end in merged:
            start = max(start, 0)
            passage = np.array([numbers.get(w, -1) for w in words[start:end]])
            score, stop = align(coded, passage)
            if score / (MATCH * len(item)) > best[0]:
                back = align(coded[::-1], passage[:stop][::-1])[1]
                best = (score / (MATCH * len(item)), start + stop - back, start + stop)
        whole = MATCH * len(item)
        if best[0] >= max(least, min(LEAST_SCORE, whole) / whole):
            found.append((number, *best))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[Item]]:
    """The benchmark's items in blocks of bounded text size; items without words are left out."""
    rows = benchmark.select("item_id", "text").where("text IS NOT NULL").dropDuplicates()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for k in range(n):
        part = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).orderBy("item_id", "text").collect()
        yield [Item(r["item_id"], words) for r in part if (words := words_of(r["text"]))]


def _aligner(items: list[Item], seeds: dict, gapped: dict, least: float, kind: str):
    @F.pandas_udf(f"array<struct<item_id:{kind},score:double,start_word:int,end_word:int>>")
    def aligned(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            best: dict = {}
            for number, score, start, end in find_items(words_of(text), items, seeds, gapped, least):
                item = items[number].item_id
                if item not in best or score > best[item]["score"]:
                    best[item] = {"item_id": item, "score": score, "start_word": start, "end_word": end}
            rows.append(list(best.values()))
        return pd.Series(rows)

    return aligned


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> Column:
    """Expression over ``docs.text``: the benchmark items found in each whole text.

    An array of (item_id, score, start_word, end_word), empty where nothing leaked.
    ``score`` is the alignment's share of a perfect copy's; at least ``least`` counts,
    and items of few words need a larger share, so that a common phrase is no leak.
    NULL and empty texts hold nothing.  Several rows of one ``item_id`` are variants, of which the best match counts.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = []
    for items in _blocks(benchmark):
        counts = count_words(docs, {w for item in items for w in item.words}) if items else {}
        found.append(_aligner(items, rare_seeds(items, counts), gapped_seeds(items), least, kind)("text"))
    return found[0] if len(found) == 1 else F.concat(*found)


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``score`` and the word span; clean documents have none."""
    return docs.select("doc_id", F.explode(leaks(docs, benchmark, least)).alias("leak")).select("doc_id", "leak.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.where(F.size(leaks(docs, benchmark, least)) == 0)
