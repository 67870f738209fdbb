"""SentencePiece BPE over whole columns: encoding by vectorised merge rounds, and decoding.

The distinct words of many texts stand behind each other in one flat array of
symbols.  A round finds the best pair of every word at once (a segmented
minimum over pair ranks), merges all its places from the left, and closes the
gaps.  Words without a pair that can merge leave the array; rounds go on until
it is empty.  Merging several places at once is exact because a word stops at
the first place whose new neighbours would be merged before the next one.

A null text counts as empty and has no ids.  Repeated texts give repeated
results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from driftwood.llm.blocks import blocks

SPACE = "▁"
#: Rank of a pair that no piece spells.
NEVER = np.iinfo(np.int32).max


def runs(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of runs laid end to end: each run's start and the places behind it."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PairTable:
    """Looks up many pairs of numbers at once: a hash table that probes the next place on a clash."""

    def __init__(self, pairs: dict[int, int]):
        self.bits = max(8, (8 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, -1, np.int64)
        keys, values = np.array([*pairs], np.int64), np.array([*pairs.values()], np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            self.keys[slots[free]] = keys[free]  # of several on one place, the last stays
            own = self.keys[slots] == keys
            self.values[slots[own]] = values[own]
            keys, values, slots = keys[~own], values[~own], (slots[~own] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Value of each key, -1 for those that are not in the table."""
        slots = self._slots(keys)
        found = self.keys[slots]
        values = self.values[slots]
        clash = np.flatnonzero((found != keys) & (found >= 0))
        values[found != keys] = -1
        while len(clash):
            slots[clash] = (slots[clash] + 1) % len(self.keys)
            found = self.keys[slots[clash]]
            same = found == keys[clash]
            values[clash[same]] = self.values[slots[clash[same]]]
            clash = clash[~same & (found >= 0)]
        return values


class PieceCoder:
    """Encodes and decodes texts with one BPE model that falls back to bytes.

    Single characters without a piece are symbols too, numbered behind the pieces.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.size = self.model.vocab_size()
        names = [self.model.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        if any(map(self.model.is_unused, plain)):
            raise ValueError("models with unused pieces are not supported")
        ids = {names[i]: i for i in plain}
        self.bytes = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.labels = [b""] * self.size
        for i in plain:
            self.labels[i] = names[i].replace(SPACE, " ").encode()
        for value, i in enumerate(self.bytes.tolist()):
            self.labels[i] = bytes([value])
        self.symbols = self.size + np.arange(0x110000, dtype=np.int64)
        for name, i in ids.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i

        ranks = {score: rank for rank, score in enumerate(sorted({-self.model.get_score(i) for i in plain}))}
        symbol = lambda part: ids.get(part, self.size + ord(part) if len(part) == 1 else None)
        pairs = {}
        for name, i in ids.items():
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    pairs[left << 21 | right] = i
        self.pairs = PairTable(pairs)
        self.ranks = np.full(self.size + 1, NEVER)
        self.ranks[plain] = [ranks[-self.model.get_score(i)] for i in plain]
        # Two characters that no piece holds side by side never join: words may be cut between them.
        self.inside = PairTable({ord(a) << 21 | ord(b): 1 for name in ids for a, b in zip(name, name[1:])})
        cuts = not any(re.search(f"[^{SPACE}]{SPACE}", name) for name in ids)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if cuts else "(?s).+").findall
        self.run = self._space_run(ids)

    def _space_run(self, ids: dict[str, int]) -> int:
        """Length of the spaces' longest piece where it takes up long runs from the left, or 0.

        That holds if pieces of spaces merge after all others and equally
        late: the leftmost then grows to full length before the next one starts.
        """
        spaces = [name for name in ids if len(name) > 1 and not name.strip(SPACE)]
        worst = min(map(self.model.get_score, ids.values()))
        if not spaces or any(self.model.get_score(ids[s]) != worst for s in spaces):
            return 0
        if any(name.startswith(2 * SPACE) and name.strip(SPACE) for name in ids):
            return 0
        longest = max(spaces, key=len)
        same = self.merge_words([2 * longest])[0].tolist() == 2 * [ids[longest]]
        return len(longest) if same else 0

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and product of each pair of symbols."""
        made = self.pairs[left << 21 | right]
        return self.ranks[made], made

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words behind each other, and how many each word has."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbols[chars]
        at = np.arange(len(chars))
        final = np.full(len(chars), -1)
        # A segment is a stretch of one word whose characters can join.
        breaks = np.ones(len(chars), bool)
        breaks[1:] = self.inside[chars[:-1] << 21 | chars[1:]] < 0
        breaks[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        segment = np.cumsum(breaks)
        rank, made = np.full(len(chars), NEVER), np.zeros(len(chars), np.int64)
        inner = np.flatnonzero(~breaks) - 1
        rank[inner], made[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(segment, prepend=-1))
            lengths = np.diff(starts, append=len(symbols))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            live = best < NEVER
            final[at[~live]] = symbols[~live]
            symbols, at, segment, rank, made, best = (a[live] for a in (symbols, at, segment, rank, made, best))
            if not len(symbols):
                break
            # Places of the best pair, from the left, without overlaps: every other one of a run.
            hits = np.flatnonzero(rank == best)
            first = np.diff(hits, prepend=-2) > 1
            hits = hits[(np.arange(len(hits)) - np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))) % 2 == 0]
            hits = self._until_better(hits, symbols, segment, made, best)
            symbols[hits] = made[hits]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            moved = np.cumsum(stays) - 1
            symbols, at, segment, rank, made = (a[stays] for a in (symbols, at, segment, rank, made))
            changed = np.zeros(len(symbols), bool)
            changed[moved[hits]] = True
            changed[:-1] |= changed[1:]
            rank[changed] = NEVER
            new = np.flatnonzero(changed[:-1])
            new = new[segment[new] == segment[new + 1]]
            rank[new], made[new] = self._pairs(symbols[new], symbols[new + 1])
        return self._with_bytes(final, chars, sizes)

    def _until_better(self, hits, symbols, segment, made, best) -> np.ndarray:
        """The places to merge now: those up to a segment's first whose product makes a pair of equal or better rank."""
        product, after = made[hits], np.minimum(hits + 2, len(symbols) - 1)
        right, _ = self._pairs(product, symbols[after])
        right[(hits + 2 >= len(symbols)) | (segment[after] != segment[hits])] = NEVER
        joined = np.diff(hits, prepend=-9) == 2
        before = np.where(joined, np.roll(product, 1), symbols[hits - 1])
        left, _ = self._pairs(before, product)
        left[(hits == 0) | (segment[hits - 1] != segment[hits])] = NEVER
        stops = np.cumsum(np.minimum(left, right) <= best[hits])
        earlier = np.concatenate([[0], stops[:-1]])
        start = np.diff(segment[hits], prepend=-1) != 0
        return hits[earlier == np.maximum.accumulate(np.where(start, earlier, 0))]

    def _with_bytes(self, final: np.ndarray, chars: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drop merged places, spell characters without a piece in bytes, and count ids per word."""
        word = np.repeat(np.arange(len(sizes)), sizes)[final >= 0]
        ids = final[final >= 0]
        odd = np.flatnonzero(ids >= self.size)
        if len(odd):
            spelled = [self.bytes[list(chr(c).encode())] for c in (ids[odd] - self.size).tolist()]
            times = np.ones(len(ids), np.int64)
            times[odd] = list(map(len, spelled))
            word, ids = np.repeat(word, times), np.repeat(ids, times)
            ids[ids >= self.size] = np.concatenate(spelled)
        return ids, np.bincount(word, minlength=len(sizes))

    def _split(self, text: str) -> list[str]:
        words = self.words(self.model.normalize(text))
        if self.run and 3 * self.run * SPACE in text.replace(" ", SPACE):
            cut = re.compile(f"{SPACE}{{{self.run}}}(?={SPACE}{{{self.run}}})|.+", re.S).findall
            words = [part for word in words for part in cut(word)]
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text."""
        split = list(map(self._split, texts))
        codes, distinct = pd.factorize(np.array([w for words in split for w in words], object))
        ids, sizes = self.merge_words(distinct.tolist())
        starts = np.cumsum(sizes) - sizes
        tokens = np.concatenate([[0], np.cumsum(sizes[codes])]).astype(int)
        flat = ids[runs(sizes[codes], starts[codes])].astype(np.int32)
        ends = tokens[np.cumsum(list(map(len, split)), dtype=int)]
        return np.split(flat, ends[:-1]) if texts else []

    def decode(self, ids: np.ndarray) -> str:
        """Text that ``ids`` spell, without the space put before it; bytes that are no UTF-8 become U+FFFD."""
        return self.spell(ids).removeprefix(b" ").decode("utf-8", "replace")

    def spell(self, ids: np.ndarray) -> bytes:
        """Bytes of the pieces, one behind the other."""
        return b"".join(map(self.labels.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def coder(model: bytes) -> PieceCoder:
    """The coder of a model, set up once per Python process."""
    return PieceCoder(model)


def round_trip(spark: SparkSession, path: str, text: Column) -> Column:
    """``ids`` (array of int) of each whole text, and ``decoded``, the text they spell.

    ``path`` names the model file; it is sent to all tasks (its size is fixed, under 1 MB).
    """
    with open(path, "rb") as f:
        sent = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = coder(sent.value)
        for texts in batches:
            for block in blocks(t.as_py() for t in texts):
                ids = own.encode(block)
                columns = pa.array(ids, pa.list_(pa.int32())), pa.array(map(own.decode, ids), pa.string())
                yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")))
