"""Near duplicates and repeated strings against brute force."""

import random
from collections import Counter

import pytest

from driftwood.llm import near_duplicates, repeated_passages, repeated_text


def words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def near_texts():
    texts = [None, "", " \n", "one two", "ONE  two", "one two three"]
    for seed in range(12):
        base = words(seed, 150)
        texts += [" ".join(base), " ".join(base)]
        for changes in (1, 2, 3, 5, 12):
            other = list(base)
            for at in random.Random(seed + changes).sample(range(150), changes):
                other[at] = "changed"
            texts.append(" ".join(other))
    return texts


def grams(text):
    w = (text or "").lower().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    texts = near_texts()
    sets = [grams(t) for t in texts]
    near = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    linked = [[j for j in range(len(sets)) if j != i and near(sets[i], sets[j])] for i in range(len(sets))]
    group = list(range(len(sets)))
    for _ in sets:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(sets))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS class", "2 AS band")
    expected = {i: (group[i], len(linked[i])) for i in range(len(sets))}
    for chunk in (near_duplicates.CHUNK, 3):  # the small chunk deals every group over several tasks
        monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
        rows = near_duplicates.near_duplicates(docs, "doc_id").collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == expected and len(rows) == len(texts)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs, "doc_id").count() == 0
    assert repeated_text.remove_repeated(docs).count() == 0


@pytest.mark.parametrize("length", [20, 60])
def test_removal_equals_brute_force(spark, length):
    shared = " ".join(words(99, 40))
    texts = [None, "", "short", "é" * 100, "ab" * 200, shared, shared, " ".join(words(98, 300))]
    for seed in range(20):
        own = " ".join(words(seed, 60))
        texts.append(own[:150] + shared[seed : seed + 2 * length - 3 * (seed % 15)] + "ü" + own[150:])
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS start", "'y' AS kept")
    rows = repeated_text.remove_repeated(docs, length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = data[row.doc_id]
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert len(row.removed_starts) == sum(i in gone and i - 1 not in gone for i in range(len(text)))
        assert row.start == "x"


def test_passages_of_over_50_words_go_however_short(spark):
    short = " ".join("abcdefghij"[i % 10] + str(i % 7) for i in range(51))
    nearly = " ".join(f"n{i}" for i in range(50))
    wordless = "".join(words(97, 90))[:400]
    own = [" ".join(words(seed, 80)) for seed in range(8)]
    texts = [
        f"{own[0]} {short} {own[1]}", f"{own[2]}é\u00a0{short.replace(' ', chr(10), 9)} {own[3]}",
        f"{own[4]} {nearly} {own[5]}", f"{own[6]} {nearly} {own[7]}", f"six {wordless} two", f"four {wordless} one", "", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_passages.remove_passages(docs).collect()}
    assert got == {
        0: f"{own[0]}  {own[1]}", 1: f"{own[2]}é\u00a0 {own[3]}", 2: texts[2], 3: texts[3],
        4: "sixtwo", 5: "fourone", 6: "", 7: None,
    }


def test_passages_need_one_python_worker_a_task(spark, monkeypatch):
    searched = []

    def spans(texts, *options):
        searched.append(texts._jdf.queryExecution().toString())
        return repeated_text.repeated_spans(texts, *options)

    monkeypatch.setattr(repeated_passages, "repeated_spans", spans)
    docs = spark.createDataFrame([(0, "one two"), (1, None)], "doc_id long, text string")
    assert repeated_passages.remove_passages(docs).count() == 2
    assert len(searched) == 2 and not any("Python" in plan for plan in searched)
