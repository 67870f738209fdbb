"""Tokens per section of a document, counted on one encoding of the whole text.

Encoding sections one by one gives other tokens than the model will see.
Here each text is encoded once; the tokens' character spans are then joined
to the sections' spans, and a token that crosses a border goes to the section
a stated rule names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructType

from driftwood.llm.bpe import library_coder, load_tokenizer

#: Which section gets a token that crosses a border: the one that holds its
#: first character, its last one, or most of them (the earlier one on a tie).
RULES = ("first", "last", "most")


def token_ends(token_bytes: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Character spans of tokens from their sizes in bytes.

    A character split over several tokens belongs to each of their spans.
    """
    starts_char = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(starts_char)])
    ends = np.cumsum(token_bytes)
    starts = ends - token_bytes
    return chars[starts + 1] - 1, chars[ends]


def attribute(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token span; section i covers ``borders[i]`` to ``borders[i + 1]``."""
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, ends - 1, "right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    best, most = first.copy(), np.minimum(ends, borders[first + 1]) - starts
    for step in range(1, int((last - first).max(initial=0)) + 1):
        section = np.minimum(first + step, last)
        shared = np.minimum(ends, borders[section + 1]) - np.maximum(starts, borders[section])
        better = (first + step <= last) & (shared > most)
        best[better], most[better] = section[better], shared[better]
    return best


def section_tokens(
    docs: DataFrame, tokenizer: str, keys: list[str], border: str = r"\n", rule: str = "first", text: str = "text"
) -> DataFrame:
    """Token count of every section of every whole text.

    A section ends behind each match of the pattern ``border`` and at the end
    of the text.  Returns ``keys`` plus ``section`` (from 0), ``start`` and
    ``end`` (characters) and ``n_tokens``; a document's counts add up to its
    tokens.  A null or empty text has one empty section with no tokens.
    Repeated rows give repeated results; other columns are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    load = load_tokenizer(docs.sparkSession, tokenizer, library_coder)
    schema = StructType([docs.schema[k] for k in keys])
    for name in ("section", "start", "end", "n_tokens"):
        schema.add(name, IntegerType())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, pattern = load(), re.compile(border)
        for batch in batches:
            found = []
            for row, value in enumerate(batch[text]):
                value = value or ""
                inner = [m.end() for m in pattern.finditer(value) if 0 < m.end() < len(value)]
                borders = np.array([0, *inner, len(value)])
                starts, ends = token_ends(encoder.sizes[encoder.encode(value)], value.encode())
                tokens = np.bincount(attribute(starts, ends, borders, rule), minlength=len(borders) - 1)
                found.append((np.full(len(tokens), row), np.arange(len(tokens)), borders[:-1], borders[1:], tokens))
            if found:
                row, *values = map(np.concatenate, zip(*found))
                out = pd.DataFrame(dict(zip(schema.names[len(keys) :], values)))
                yield pd.concat([batch[keys].iloc[row].reset_index(drop=True), out], axis=1)

    return docs.select(*keys, text).mapInPandas(count, schema)
