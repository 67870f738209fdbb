"""Nearest binary codes against a full scan."""

import random

import pytest

from driftwood.llm import hamming


@pytest.mark.parametrize("blocks", [(200_000, 2_000), (70, 9)])
def test_nearest_equal_a_full_scan(spark, monkeypatch, blocks):
    monkeypatch.setattr(hamming, "CODE_BLOCK", blocks[0])
    monkeypatch.setattr(hamming, "QUERY_BLOCK", blocks[1])
    draw = random.Random(5)
    codes = [draw.getrandbits(64) for _ in range(150)]
    codes += [codes[i % 20] ^ (1 << draw.randrange(64)) for i in range(100)] + [codes[0]] * 15
    rows = [(i, bytearray(c.to_bytes(8, "little"))) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, rows[3], (None, rows[0][1]), (999, None)], "id long, code binary")
    found = hamming.nearest_codes(table, table.where("id % 20 = 0"), "id", k=7).collect()
    for query in range(0, len(codes), 20):
        near = sorted(((codes[query] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != query)[:7]
        own = sorted((r["rank"], r.distance, r.neighbour) for r in found if r.id == query)
        assert [(d, n) for _, d, n in own] == near


def test_sign_codes(spark):
    table = spark.createDataFrame([(1, [0.5, -1.0, 2.0]), (2, None)], "id long, v array<double>")
    got = {r.id: r.code for r in hamming.sign_codes(table, "v").collect()}
    assert bytes(got[1]) == bytes([0b10100000, 0]) and got[2] is None
