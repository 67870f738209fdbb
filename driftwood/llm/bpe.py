"""Byte-level BPE as a finite automaton over tokens: encoding and decoding of whole texts.

The automaton reads tokens; it accepts exactly the token sequences that BPE
produces.  It starts as one state with an arc for every byte.  Each merge
``(u, v) -> w`` adds one gadget: the state that ``u`` leads to is copied
without its ``v`` arc, every ``u`` arc is led into the copy, and every state
with a ``u`` arc gains a ``w`` arc to where ``v`` led.  A text has one path
through this automaton, so a word is encoded by following arcs (longest label
first, stepping back from dead ends) and decoded by emitting the arcs' labels.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
A null text counts as empty and has an empty id list.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from driftwood.llm.blocks import blocks

#: How the byte-level vocabulary splits a text before merging.
PRE_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A text may be cut between a visible character and a space without changing its tokens.
CUT = regex.compile(r"(?<=\S)(?= )")
#: White space of this many characters is cut out before a text is split into words.
LONG_SPACE = 100_000
LONG_RUN = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}+")
#: Encoded chunks that a task remembers before it starts afresh; bounds its memory only.
REMEMBERED = 100_000
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """Token automaton compiled from an ordered list of merges."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[int, int, int]]):
        self.labels = dict(map(reversed, vocabulary.items()))
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.made = dict.fromkeys(self.labels, NEVER)
        #: missing[u][v]: the merge whose gadget took arc v from the state after u.
        self.missing: dict[int, dict[int, int]] = {}
        self.arcs: dict[int, bool] = {}
        self.tokens = {label: t for label, t in vocabulary.items() if len(label) == 1}
        for step, (u, v, w) in enumerate(merges):
            if self._arc(u, v, step):
                self._add_gadget(step, u, v, w)
        self.longest = max(map(len, self.tokens), default=1)

    @cached_property
    def tree(self) -> dict:
        """Labels as a tree: byte -> (subtree, token that ends here or None)."""
        tree: dict = {}
        for label, token in self.tokens.items():
            node = tree
            for byte in label[:-1]:
                node, _ = node.setdefault(byte, ({}, None))
            node[label[-1]] = (node.get(label[-1], ({},))[0], token)
        return tree

    @cached_property
    def shorter(self) -> dict[int, int | None]:
        """The longest other token that a token's label starts with (None: there is none)."""
        return {token: self._longest(label[:-1], 0) for label, token in self.tokens.items()}

    def _add_gadget(self, step: int, u: int, v: int, w: int) -> None:
        self.missing.setdefault(u, {})[v] = step
        self.left[w], self.right[w], self.made[w] = u, v, step
        self.tokens[self.labels[w]] = w

    def _arc(self, u: int, v: int, now: int = NEVER) -> bool:
        """Whether the state after token ``u`` has an arc ``v`` once ``now`` gadgets are in.

        A state copied from another lacks what that one lacked when copied
        (the walk over right parts), and gains a merged token's arc only if it
        then had the arc of the token's left part (the walk over left parts).
        """
        until = now
        while True:
            if lacks := self.missing.get(u):
                label, gained = v, NEVER
                while True:
                    step = lacks.get(label)
                    if step is not None and step < until and step <= gained:
                        return False
                    if label not in self.left:
                        break
                    gained, label = self.made[label], self.left[label]
            if u not in self.right:
                return True
            until, u = min(until, self.made[u]), self.right[u]

    def encode(self, word: bytes) -> list[int]:
        """The labels of the automaton's one path that spells ``word``."""
        path: list[int] = []
        ends: list[int] = [0]
        dead: set[int] = set()
        arcs, shorter, size = self.arcs, self.shorter, len(word)
        token = self._longest(word, 0)
        while ends[-1] < size:
            while token is not None:
                end = ends[-1] + len(self.labels[token])
                if end not in dead:
                    if not path:
                        break
                    key = path[-1] << 20 | token
                    follows = arcs.get(key)
                    if follows is None:
                        follows = arcs[key] = self._arc(path[-1], token)
                    if follows:
                        break
                token = shorter[token]
            if token is None:
                dead.add(ends.pop())
                token = shorter[path.pop()]
            else:
                path.append(token)
                ends.append(end)
                token = self._longest(word, end)
        return path

    def _longest(self, word: bytes, at: int) -> int | None:
        node, found = self.tree, None
        for byte in word[at : at + self.longest]:
            if byte not in node:
                break
            node, token = node[byte]
            if token is not None:
                found = token
        return found


class _Chunks(dict):
    """Remembers the packed ids of text chunks, each encoded behind ``before``."""

    def __init__(self, coder: TextCoder, before: str):
        super().__init__()
        self.coder, self.before = coder, before

    def __missing__(self, chunk: str) -> bytes | None:
        if self.before and (not chunk or chunk[-1].isspace()):
            value = None  # the next space belongs to this white space: cut elsewhere
        else:
            value = self.coder.pack(self.before + chunk)
        if len(chunk) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = value
        return value


class TextCoder:
    """Encodes and decodes whole texts with one vocabulary file (JSON of a byte-level BPE)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        names = {name: i for name, i in spec["model"]["vocab"].items() if all(c in letters for c in name)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.automaton = MergeAutomaton(
            {to_bytes(name): i for name, i in names.items()}, [(names[u], names[v], names[u + v]) for u, v in merges]
        )
        self.special = {token["content"]: token["id"] for token in spec.get("added_tokens") or []}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.labels = [b""] * (1 + max([*names.values(), *self.special.values()]))
        for token, label in self.automaton.labels.items():
            self.labels[token] = label
        for name, token in self.special.items():
            self.labels[token] = name.encode()
        self.words: dict[str, bytes] = {}
        self.first, self.later = _Chunks(self, ""), _Chunks(self, " ")

    def pack(self, text: str) -> bytes:
        """Packed ids of a chunk, word by word."""
        words = [text] if text.isalpha() or text[:1] == " " and text[1:].isalpha() else PRE_SPLIT.findall(text)
        return b"".join(map(self._word, words))

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            path = self.automaton.encode(word.encode())
            ids = struct.pack(f"<{len(path)}I", *path)
            if len(word) < 100:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if any(name in text for name in self.special):
            parts = self.specials.split(text)
            return b"".join(
                struct.pack("<I", self.special[p]) if p in self.special else self.encode(p) for p in parts if p
            )
        start, *rest = text.split(" ")
        packed = [None] if start[-1:].isspace() else [self.first[start], *map(self.later.__getitem__, rest)]
        if None in packed:
            packed = map(self.first.__getitem__, CUT.split(text))
        return b"".join(packed)

    def decode(self, ids: bytes) -> str:
        """Text spelled by the labels of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(tokenizer_json: str) -> TextCoder:
    """The coder of a vocabulary, compiled once per Python process."""
    return TextCoder(tokenizer_json)


class LibraryCoder:
    """The same vocabulary in a compiled library, for operators that only need the ids.

    The library takes a token's id as its rank, so ids must rise in merge
    order.  Its split pattern fails on very long white space; such a run is
    one word but for its last character, and is cut out and merged as one.
    """

    def __init__(self, tokenizer_json: str):
        built = TextCoder(tokenizer_json)
        tokens = built.automaton.tokens
        made = [token for token in tokens.values() if len(built.labels[token]) > 1]
        if made != sorted(made):
            raise ValueError("this vocabulary's ids do not follow its merge order")
        self.labels, self.special, self.specials = built.labels, built.special, built.specials
        self.sizes = np.array(list(map(len, self.labels)))
        self.split = tiktoken.Encoding("words", pat_str=PRE_SPLIT.pattern, mergeable_ranks=tokens, special_tokens={})
        self.tokens = tokens

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """Takes a text as one word; only needed for very long white space."""
        return tiktoken.Encoding("word", pat_str="(?s:.+)", mergeable_ranks=self.tokens, special_tokens={})

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of a whole text; with ``special``, a special token's own string becomes that token."""
        if special and any(name in text for name in self.special):
            parts = [[self.special[p]] if p in self.special else self.encode(p, False) for p in self.specials.split(text)]
            return np.concatenate(parts).astype(np.uint32)
        if len(text) < LONG_SPACE:
            return self.split.encode_to_numpy(text, disallowed_special=())
        parts, start = [], 0
        for run in LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self.encode_part(self.split, text[start : run.start()]), self.encode_part(self.whole, text[run.start() : end])]
            start = end
        return np.concatenate([*parts, self.encode_part(self.split, text[start:])])

    @staticmethod
    def encode_part(library: tiktoken.Encoding, part: str) -> np.ndarray:
        return library.encode_to_numpy(part, disallowed_special=())


@lru_cache(maxsize=2)
def library_coder(tokenizer_json: str) -> LibraryCoder:
    """The library's coder of a vocabulary, set up once per Python process."""
    return LibraryCoder(tokenizer_json)


def load_tokenizer(spark: SparkSession, path: str, build: Callable = coder) -> Callable:
    """Send the vocabulary file at ``path`` to all tasks (its size is fixed, a few MB); call the result there."""
    with open(path, encoding="utf-8") as f:
        sent = spark.sparkContext.broadcast(f.read())
    return lambda: build(sent.value)


def round_trip(spark: SparkSession, path: str, text: Column) -> Column:
    """``ids`` of each whole text as in :func:`encode_text`, and ``decoded``, the text they spell, by one coder."""
    load = load_tokenizer(spark, path)

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = load()
        for texts in batches:
            for block in blocks(t.as_py() for t in texts):
                ids = list(map(own.encode, block))
                columns = pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())
                yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")))


def encode_text(spark: SparkSession, path: str, text: Column) -> Column:
    """Packed token ids of ``text``, encoded whole, without added special tokens.

    A special token's own string in a text becomes that token, as usual for
    this kind of vocabulary file.
    """
    load = load_tokenizer(spark, path)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_one = load().encode
        for texts in batches:
            yield pd.Series([encode_one(t) for t in texts], dtype=object)

    return _batched(encode, BinaryType())(F.coalesce(text, F.lit("")))


def decode_ids(spark: SparkSession, path: str, ids: Column) -> Column:
    """Text of packed token ids (null: null); special tokens are spelled out."""
    load = load_tokenizer(spark, path)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode_one = load().decode
        for packed in batches:
            yield pd.Series([None if p is None else decode_one(p) for p in packed], dtype=object)

    return _batched(decode, StringType())(ids)


def _batched(function: Callable, kind):
    function.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(function, kind)
