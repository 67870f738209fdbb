"""Encoding, token counts and packing against the tokenizer library and plain rules."""

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftwood.llm import bpe, packing, token_counts
from driftwood.llm.queries import tokenizer_file

TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n and lines\t\n",
    "It's we'll 1234 §$% naïve Straße 漢字 🙂🙃  x",
    "ends here<|endoftext|>starts again",
    "a" * 5000,
    "long words " * 3000,
    "long words " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("length", F.lit("x"))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_encoding_and_decoding_equal_the_library(spark, docs, library):
    ids = docs.select("doc_id", bpe.encode_text(spark, tokenizer_file(), F.col("text")).alias("ids"))
    for row in ids.withColumn("text", bpe.decode_ids(spark, tokenizer_file(), F.col("ids"))).collect():
        expected = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.text == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_add_up(docs, library, rule):
    rows = token_counts.section_tokens(docs, tokenizer_file(), ["doc_id"], rule=rule).collect()
    for number, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == number]
        assert sum(r.n_tokens for r in own) == len(library.encode(text or "", add_special_tokens=False).ids)
        assert max(r.end for r in own) == len(text or "")


def test_border_tokens_follow_the_rule():
    # One token covers characters 2 to 6; the border at 3 leaves it one character before and three behind.
    spans = np.array([2]), np.array([6])
    assert [token_counts.attribute(*spans, np.array([0, 3, 9]), rule)[0] for rule in ("first", "last", "most")] == [0, 1, 1]


def test_packing_places_every_piece_without_gaps(docs, library):
    packed = packing.pack_pieces(packing.token_pieces(docs, tokenizer_file(), ["doc_id"])).toPandas()
    for number, own in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*library.encode(TEXTS[number] or "", add_special_tokens=False).ids, 0]
        assert (own["length"].iloc[1:] == 2048).all()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        ends = own["length"].cumsum()
        assert own["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 2048


def test_packing_wastes_little():
    lengths = np.random.default_rng(3).integers(1, 900, 5000)
    sequence, _ = packing.pack_lengths(lengths, 2048)
    assert sequence.max() + 1 <= -(-lengths.sum() // 2048) + 2


def test_packing_an_empty_table(docs):
    pieces = packing.token_pieces(docs.limit(0), tokenizer_file(), ["doc_id"])
    assert packing.pack_pieces(pieces).count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.exists(tokenizer_file())


def test_very_long_white_space(library):
    coder = bpe.library_coder(open(tokenizer_file(), encoding="utf-8").read())
    text = "a" + "\n" * 1_100_000 + " b" + " " * 1_100_000
    ids = coder.encode(text)
    assert b"".join(map(coder.labels.__getitem__, ids.tolist())).decode() == text


def test_white_space_runs_equal_the_library(library, monkeypatch):
    monkeypatch.setattr(bpe, "LONG_SPACE", 4)
    monkeypatch.setattr(bpe, "LONG_RUN", bpe.regex.compile(r"\p{White_Space}{4,}+"))
    coder = bpe.library_coder(open(tokenizer_file(), encoding="utf-8").read())
    for text in ("a" + " " * 9 + "b", " \n" * 9 + "b<|endoftext|>" + " " * 8 + "<|endoftext|>x", "a\t\t\t\t\t\t1" + " " * 5 + "!", " " * 7):
        assert coder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_the_library_coder_keeps_no_label_tree():
    text = open(tokenizer_file(), encoding="utf-8").read()
    tracemalloc.start()
    try:
        bpe.LibraryCoder(text)
        assert tracemalloc.get_traced_memory()[1] < 55e6
    finally:
        tracemalloc.stop()
