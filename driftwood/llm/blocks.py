"""Cutting a task's texts into stretches, which bound what it holds at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd

#: Characters and texts that are handled together.
BLOCK_CHARS = 500_000
BLOCK_ROWS = 4096


def blocks(texts: Iterable[str], chars: int = BLOCK_CHARS, rows: int = BLOCK_ROWS) -> Iterator[list[str]]:
    """Stretches of at most ``chars`` characters and ``rows`` texts, in order; longer texts stand alone."""
    block: list[str] = []
    size = 0
    for text in texts:
        if block and (size + len(text) > chars or len(block) >= rows):
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def slices(batches: Iterable[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, for functions whose results are many times a row."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]
