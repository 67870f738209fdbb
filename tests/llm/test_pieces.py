"""Piece encoding against its library, and the alignment of two vocabularies against a plain count."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from driftwood.llm import alignment, piece_bpe
from driftwood.llm.blocks import BLOCK_ROWS, blocks
from driftwood.llm.bpe import byte_letters
from driftwood.llm.queries import piece_file, tokenizer_file

TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n and lines\t\n",
    "It's 1234 §$% naïve Straße 漢字 🙂 \x00 x<s></s><0x41> <|endoftext|>",
    "a▁b ▁",
    "state" * 900 + " " * 333 + "ends",
    "ab" * 3000,
    "state of the art " * 50,
    "state of the art " * 50,
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=piece_file())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 8 else 2**60 + i, text) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit("x")).withColumn("pair", F.lit("y"))


def test_pieces_equal_the_library(docs, model):
    rows = docs.select("text", piece_bpe.round_trip(docs.sparkSession, piece_file(), F.col("text")).alias("c")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.c.ids == model.encode(row.text or "")
        assert row.c.decoded == model.decode(row.c.ids)


def test_merges_that_open_better_merges_keep_their_order(model):
    draw = random.Random(5)
    parts = ["er", "in", "on", "re", "st", "ate", "a", "t", " ", "   ", "é", "漢"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(200))) for _ in range(800)]
    with open(piece_file(), "rb") as f:
        ids = piece_bpe.coder(f.read()).encode(texts)
    assert [i.tolist() for i in ids] == model.encode(texts)


def test_blocks_keep_every_text_in_order():
    texts = ["a" * n for n in (3, 9, 0, 0, 2, 40, 1)]
    assert [len(b) for b in blocks(texts, chars=12, rows=3)] == [3, 2, 1, 1]
    assert list(blocks([])) == []


def plain_links(text, tokenizer, model):
    """Links and groups of a text by walking over the bytes of both encodings."""
    letters, names = byte_letters(), {i: name for name, i in tokenizer.get_vocab().items()}
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    of_a = [i for i, t in enumerate(a) for _ in names[t]]
    spelled = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
    of_b = [i for i, s in enumerate(spelled) for _ in s]
    if not text or b"".join(spelled) != (" " + text).encode() or bytes(letters[c] for t in a for c in names[t]) != (" " + text).encode():
        return [], "", 0, 0
    links, groups, start = list(dict.fromkeys(zip(of_a, of_b))), [], (0, 0)
    for i in range(1, len(of_a) + 1):
        if i == len(of_a) or of_a[i] != of_a[i - 1] and of_b[i] != of_b[i - 1]:
            end = of_a[i - 1] + 1, of_b[i - 1] + 1
            groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a, b), start, end)))
            start = end
    return [(a[i], b[j]) for i, j in links], ";".join(groups), len(a), len(b)


@pytest.mark.parametrize("most", [1 << 16, BLOCK_ROWS])
def test_alignment_equals_a_plain_count(docs, model, most, monkeypatch):
    monkeypatch.setattr(alignment, "CONTAINER_DOCS", most)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.no_truncation(), tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    documents, postings = alignment.index_documents(docs, tokenizer_file(), piece_file(), ["doc_id"])
    plain = [plain_links(text or "", tokenizer, model) for text in TEXTS]
    count = Counter(link for links, *_ in plain for link in links)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    expected = Counter(
        (None if i == 8 else 2**60 + i, a, b, groups.count(";") + bool(groups), len(links), groups,
         sum(count[link] == best[link[1]] for link in links), sum(count[link] for link in links))
        for i, (links, groups, a, b) in enumerate(plain)
    )
    assert Counter(map(tuple, alignment.link_scores(documents, postings).collect())) == expected
    pairs = {(r.a_id, r.b_id): (r.n_links, r.n_docs) for r in alignment.pair_counts(postings).collect()}
    assert pairs == {link: (n, sum(link in links for links, *_ in plain)) for link, n in count.items()}


def test_aligning_an_empty_table(docs):
    documents, postings = alignment.index_documents(docs.limit(0), tokenizer_file(), piece_file(), ["doc_id"])
    assert alignment.link_scores(documents, postings).count() == 0


def test_bitmaps_keep_their_places():
    for places in ([0], [7, 65535], list(range(0, 60000, 3)), [5, 6, 7, 8]):
        assert alignment.unpack_bitmap(alignment.pack_bitmap(np.array(places))).tolist() == places
