"""Removing passages that occur more than once in a corpus, by words and by bytes.

A passage is repeated if its words stand elsewhere in the same order, whatever
the white space between them.  Every word becomes a code of one width, so the
search for repeated strings finds repeated rows of words.  Texts with long
words, or written without spaces, can repeat many bytes in few words; these
are searched byte by byte as well.
"""

from __future__ import annotations

import re
from base64 import b64encode

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.hashing import text_names
from driftwood.llm.repeated_text import join_split, left_over, repeated_spans

#: Characters of a word's code; each holds six bits of the word's digest.
CODE = 8


def word_codes(text: str) -> bytes:
    """The codes of all words of a text in a row."""
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, text.split())), np.uint8)
    return b64encode(digests.reshape(-1, 8)[:, : CODE * 6 // 8].tobytes())


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last."""
    edges = np.cumsum([0, *(len(part.encode()) for part in re.split(r"(\s+)", text))])
    starts, ends = edges[:-1:2], edges[1::2]
    return starts[ends > starts], ends[ends > starts]


def has_wordless_stretch(text: str, words: int, length: int) -> bool:
    """Whether ``length`` bytes in a row may hold fewer than ``words`` whole words."""
    data = np.frombuffer(text.encode(), np.uint8)
    space = (data == 32) | (data >= 9) & (data <= 13)
    begun = np.cumsum(np.append(0, ~space & np.append(True, space[:-1])[: len(space)]))
    return len(data) >= length and bool((begun[length:] - begun[:-length] < words + 2).any())


def remove_passages(docs: DataFrame, words: int = 51, length: int = 400, text: str = "text") -> DataFrame:
    """The same rows without the passages of ``words`` words, or ``length`` bytes in fewer words, that also start elsewhere.

    All occurrences go, judged on the input, within one text too.  Characters
    that a cut splits go as well; null texts stay null.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    names = text_names(whole)
    texts = docs.select(*names, whole.alias("text"))

    def wordless(text: str) -> bytes:
        return text.encode() if has_wordless_stretch(text, words, length) else b""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        rows = []
        for value, *spans in zip(texts, starts, ends, first, last):
            if value is None or spans[0] is None and spans[2] is None:
                rows.append(value)
                continue
            a, b, first_code, last_code = (np.array([], int) if s is None else s for s in spans)
            if len(first_code):
                begins, stops = word_places(value)
                a = np.append(a, begins[-(-first_code // CODE)])
                b = np.append(b, stops[last_code // CODE - 1])
            rows.append(left_over(value.encode(), a, b)[0].decode("utf-8", "ignore"))
        return pd.Series(rows, dtype=object)

    by_word = repeated_spans(texts, CODE * words, word_codes)
    by_byte = repeated_spans(texts, length, wordless)
    by_word = by_word.withColumnsRenamed({"starts": "first_codes", "ends": "last_codes"})
    spans = by_byte.join(by_word, ["text_a", "text_b"], "full")
    rest = join_split(docs.select(F.struct("*").alias("row"), *names), spans, ["text_a", "text_b"], "left")
    done = rest.select("row", cut(F.col("row")[text], "starts", "ends", "first_codes", "last_codes").alias("cut"))
    return done.select(*(F.col("cut").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
