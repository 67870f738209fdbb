"""Packing documents into token sequences of one length by the sum-of-squares rule.

Texts become pieces no longer than a sequence; pieces are dealt into groups
of bounded size, and each group is packed on its own.  Longest pieces go
first.  Each is put where the sum of the squared numbers of open sequences
per remaining gap becomes smallest, which keeps many different gaps on offer;
a new sequence is opened only if no open one has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from driftwood.llm.blocks import slices
from driftwood.llm.bpe import library_coder, load_tokenizer
from driftwood.storage import checkpoint_root

#: Pieces packed together.  A group wastes about one sequence, so larger groups waste less.
GROUP_PIECES = 50_000


def token_pieces(
    docs: DataFrame, tokenizer: str, keys: list[str], capacity: int = 2048, end_id: int = 0, text: str = "text"
) -> DataFrame:
    """Tokens of every whole text, ended by ``end_id``, in pieces of at most ``capacity``.

    Returns ``keys`` plus ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length`` and ``ids`` (packed little-endian unsigned 32-bit).
    Only longer documents are cut; then the first piece takes the odd rest.
    A null or empty text yields one piece holding ``end_id`` alone; repeated
    rows yield repeated pieces.  Other columns are not read.
    """
    load = load_tokenizer(docs.sparkSession, tokenizer, library_coder)
    schema = StructType([docs.schema[k] for k in keys])
    for name, kind in (("piece", IntegerType()), ("start", LongType()), ("length", LongType()), ("ids", BinaryType())):
        schema.add(name, kind)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load()
        for batch in slices(batches):
            rows = []
            for row, value in enumerate(batch[text]):
                ids = np.append(encoder.encode(value or ""), end_id).astype("<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((row, piece, start, end - start, ids[start:end].tobytes()))
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids"])
            yield pd.concat([batch[keys].iloc[out.pop("row")].reset_index(drop=True), out], axis=1)

    return docs.select(*keys, text).mapInPandas(cut, schema)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, by the sum-of-squares rule."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by gap
    count = np.zeros(capacity + 1, np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = lengths[i]
        # Filling gap g takes a sequence from count[g] and adds one to count[g - size];
        # a full sequence (gap 0) is closed and no longer counts.
        change = 1 - count[size:] + count[: capacity + 1 - size]
        change[0] = -count[size]
        change[count[size:] == 0] = np.iinfo(np.int64).max
        rest = int(change.argmin())
        if count[size + rest]:
            at = open_with[size + rest].pop()
            count[size + rest] -= 1
        else:
            at, rest = opened, capacity - size
            opened += 1
        sequence[i], offset[i] = at, capacity - rest - size
        if rest:
            open_with[rest].append(at)
            count[rest] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows of one sequence lie one after another from offset 0.  Every row is
    placed, repeated ones too; an empty table stays empty.  Columns of these
    names that the table already has are replaced.  The pieces are written to
    the shared checkpoint folder first, so a lost executor changes nothing.
    """
    checkpoint_root(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset").select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece"))
    rows = rows.checkpoint()
    groups = -(-rows.count() // group_pieces) or 1

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(group["length"].to_numpy(np.int64), capacity)
        return pd.DataFrame({"row": group["row"], "sequence_id": (int(key[0]) << 32) + sequence, "offset": offset})

    # Only lengths are packed; the pieces themselves are joined to their places.
    lengths = rows.select("row", F.col("piece.length").alias("length")).groupBy(F.col("row") % groups)
    places = lengths.applyInPandas(pack, "row long, sequence_id long, offset long")
    return rows.join(places, "row").select("piece.*", "sequence_id", "offset")
