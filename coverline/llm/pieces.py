"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut before each run of word-start marks, since no vocabulary entry
reaches across one.  In each stretch the adjacent symbol pairs wait on an agenda
ordered by score, then by place; the best pair merges and the pairs with its new
neighbours join the agenda, until no pair is in the vocabulary.  The agendas of
new words are worked off side by side in arrays; a long stretch without spaces has
a heap of its own over linked symbols, so its time grows little faster than its length.  Stretches are
remembered, so frequent words cost one lookup, and every new stretch is compared
with the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
_STRETCH = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Stretches remembered per Python worker, about 100 MB.
REMEMBERED = 500_000
#: Stretches merged side by side, and characters of text encoded in one go.
_TOGETHER, _CHARACTERS = 8_000, 1_000_000
#: Characters from which a stretch gets a heap of its own.
_LONG = 1000


class _Places:
    """Where each of a fixed set of distinct numbers stands, by a few hash tables; absent ones get ``len``."""

    _BITS = 20

    def __init__(self, numbers: np.ndarray) -> None:
        self.numbers = np.append(numbers, -1)
        self.tables = []
        left, random = np.arange(len(numbers)), np.random.default_rng(3)
        while len(left) or not self.tables:
            odd = int(random.integers(2**61, 2**62)) * 2 + 1
            slots = self._slot(numbers[left], odd)
            table = np.full(2**self._BITS, len(numbers), np.int32)
            table[slots[::-1]] = left[::-1]
            self.tables.append((odd, table))
            left = left[table[slots] != left]

    def _slot(self, numbers: np.ndarray, odd: int) -> np.ndarray:
        return ((numbers.astype(np.uint64) * np.uint64(odd)) >> np.uint64(64 - self._BITS)).astype(np.int64)

    def of(self, numbers: np.ndarray) -> np.ndarray:
        found = np.full(len(numbers), len(self.numbers) - 1)
        for odd, table in self.tables:
            at = table[self._slot(numbers, odd)]
            found = np.where(self.numbers[at] == numbers, at, found)
        return found


class _Numbered(dict):
    """Numbers words in the order they are first asked for; ``fresh`` lists those numbered since it was last emptied."""

    fresh: list[str]

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number


class PieceEncoder:
    """Encodes and decodes whole texts with one model; ``corrected`` counts stretches the library encodes otherwise."""

    def __init__(self, model: bytes) -> None:
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        ids = {sp.id_to_piece(i): i for i in plain}
        if any(MARK in piece.lstrip(MARK) for piece in ids):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.size = size = sp.vocab_size()
        #: Vocabulary id by code point; a character outside the vocabulary is numbered from ``size`` on.
        self.characters = np.arange(size, size + 0x110000, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        symbol = lambda part: ids.get(part, size + ord(part) if len(part) == 1 else None)
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self._WIDE + right] = i
        self.pairs = _Places(np.array(list(pairs), np.int64))
        self.merged = np.array(list(pairs.values()), np.int64)
        scores = np.array([sp.get_score(i) for i in range(size)])
        #: Place of every pair's piece in descending score; equal scores share a place.
        self.places = np.append(np.unique(-scores, return_inverse=True)[1][self.merged], self._NEVER)
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        self.corrected = 0
        self.forget()

    _WIDE, _NEVER = 2**22, 2**31

    def forget(self) -> None:
        """Start anew with no stretch known: word ``k`` will have the ids ``flat[ends[k] : ends[k + 1]]``."""
        self.known = _Numbered()
        self.known.fresh = []
        self.flat, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        """Place and merged id of every pair in the vocabulary."""
        return dict(zip(self.pairs.numbers.tolist(), zip(self.places.tolist(), self.merged.tolist())))

    def merge_long(self, stretch: str) -> list[int]:
        """Ids of the symbols left in one stretch, by a heap of adjacent pairs.

        An entry whose symbols have changed since it was pushed is passed over.
        """
        symbols = self.characters[np.frombuffer(stretch.encode("utf-32-le", "surrogatepass"), np.uint32)].tolist()
        n, by_pair = len(symbols), self.by_pair
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def entry(left: int, right: int) -> tuple[int, int, int] | None:
            pair = symbols[left] * self._WIDE + symbols[right]
            return (by_pair[pair][0], left, pair) if pair in by_pair else None

        agenda = [found for k in range(n - 1) if (found := entry(k, k + 1))]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right >= n or symbols[left] < 0 or symbols[left] * self._WIDE + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = by_pair[pair][1], -1
            after[left] = further = after[right]
            if further < n:
                before[further] = left
                if found := entry(left, further):
                    heappush(agenda, found)
            if before[left] >= 0 and (found := entry(before[left], left)):
                heappush(agenda, found)
        return [i for i in symbols if i >= 0]

    def merge(self, stretches: list[str]) -> list[list[int]]:
        """Ids of the symbols left in each stretch when its agenda of adjacent pairs is worked off."""
        long = [k for k, s in enumerate(stretches) if len(s) >= _LONG]
        if not long:
            return self.merge_words(stretches)
        rows = self.merge_words([s if len(s) < _LONG else "" for s in stretches])
        for k in long:
            rows[k] = self.spelled(self.merge_long(stretches[k]))
        return rows

    def spelled(self, symbols: list[int]) -> list[int]:
        """Vocabulary ids only: each character outside the vocabulary gives way to its spelling."""
        return list(chain.from_iterable([i] if i < self.size else self.spell(chr(i - self.size)) for i in symbols))

    def merge_words(self, stretches: list[str]) -> list[list[int]]:
        """The same for short stretches, all merged side by side: each step merges the best pair of every stretch."""
        owner = np.repeat(np.arange(len(stretches)), list(map(len, stretches)))
        symbols = self.characters[np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), np.uint32)]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            keys = symbols[:-1] * self._WIDE + symbols[1:]
            at = self.pairs.of(keys)
            at[owner[:-1] != owner[1:]] = len(self.merged)
            # Best pair of each stretch, the leftmost among equals; the last symbol starts no pair.
            rank = np.append(self.places[at], self._NEVER) * len(symbols) + np.arange(len(symbols))
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, starts)
            alive = best < self._NEVER * len(symbols)
            left = best[alive] % len(symbols)
            going = np.repeat(alive, np.diff(np.append(starts, len(symbols))))
            done.append((owner[~going], symbols[~going]))
            symbols[left] = self.merged[at[left]]
            going[left + 1] = False
            owner, symbols = owner[going], symbols[going]
        owners, flat = (np.concatenate(part) for part in zip(*done)) if done else (np.empty(0, np.int64),) * 2
        order = np.argsort(owners, kind="stable")
        ends = np.searchsorted(owners[order], np.arange(len(stretches) + 1)).tolist()
        numbers = flat[order].tolist()
        rows = [numbers[a:b] for a, b in zip(ends, ends[1:])]
        for k in np.unique(owners[flat >= self.size]).tolist():
            rows[k] = self.spelled(rows[k])
        return rows

    def spell(self, character: str) -> list[int]:
        """A character outside the vocabulary: the ids of its UTF-8 bytes, or unknown."""
        return [self.bytes[b] for b in character.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def learn(self, fresh: list[str]) -> list[list[int]]:
        """Encode new stretches and compare them with the library, whose ids hold where they differ."""
        found = self.merge(fresh)
        checked = [k for k, s in enumerate(fresh) if len(s) > 1 and s[0] == MARK]
        for k, ids in zip(checked, self.library.encode([fresh[k][1:].replace(MARK, " ") for k in checked], num_threads=1)):
            if found[k] != ids:
                found[k] = ids
                self.corrected += 1
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one row, and where each text's ids begin and end in it; new stretches are learned together."""
        if len(self.known) > REMEMBERED:
            self.forget()
        number = self.known.__getitem__
        numbers = [np.fromiter(map(number, _STRETCH.findall(self.library.normalize(text))), np.int64) if text else np.empty(0, np.int64) for text in texts]
        fresh, self.known.fresh = self.known.fresh, []
        if fresh:
            found = [ids for start in range(0, len(fresh), _TOGETHER) for ids in self.learn(fresh[start : start + _TOGETHER])]
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        words = np.concatenate(numbers) if numbers else np.empty(0, np.int64)
        starts, sizes = self.ends[words], self.ends[words + 1] - self.ends[words]
        stops = np.cumsum(sizes)
        ids = self.flat[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]
        return ids, np.append(0, stops)[np.append(0, np.cumsum(list(map(len, numbers)), dtype=np.int64))]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch in portions of bounded length; a longer text is a portion of its own."""
    portion, length = [], 0
    for text in texts:
        portion.append(text.as_py() or "")
        length += len(portion[-1])
        if length > _CHARACTERS:
            yield portion
            portion, length = [], 0
    yield portion


_ENCODERS: dict[bytes, PieceEncoder] = {}


def encode_texts(docs: DataFrame, model: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the token ids of every whole text and the text decoded from them.

    No begin or end ids are added and nothing is sampled.  NULL and empty texts have
    no ids and decode to the empty text.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def coded(texts: pa.Array) -> pa.Array:
        if model not in _ENCODERS:
            _ENCODERS[model] = PieceEncoder(model)
        encoder, rows, sizes, back = _ENCODERS[model], [], [0], []
        for portion in _portions(texts):
            ids, ends = encoder.encode(portion)
            rows.append(ids)
            sizes.extend(np.diff(ends).tolist())
            back.extend(encoder.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(ends.tolist(), ends[1:].tolist()))
        values, ends = pa.array(np.concatenate(rows)), np.cumsum(sizes, dtype=np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), values), pa.array(back, pa.string())], ["ids", "decoded"])

    return docs.withColumn(ids, coded("text")).withColumns({decoded: F.col(f"{ids}.decoded"), ids: F.col(f"{ids}.ids")})
