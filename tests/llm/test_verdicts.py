"""Toxicity, quality and main-text extraction on texts made up for the test."""

import random
import re

import pytest
import pandas as pd
from pyspark.sql import functions as F

from driftwood.llm import html_text, quality_model, quality_rules, toxicity

PLAIN = [f"{a}{b}" for a in ("mor", "tel", "sun", "gar", "lin") for b in ("ado", "ing", "eth", "ona")]


def sentence(draw, n=60):
    return " ".join(draw.choice(PLAIN) for _ in range(n))


def test_lexicon_folds_substitutions_and_spares_phrases(spark):
    lexicon = toxicity.Lexicon({"scum": 5.0}, ("pond scum",))
    texts = ["you scum", "you 5CUM!", "you ѕcum", "the pond scum grew", "", None, "discuss umbrellas"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    scores = {r.id: r.score for r in rows.select("id", toxicity.toxicity(lexicon, F.col("text")).alias("score")).collect()}
    assert [scores[i] >= 0.5 for i in range(7)] == [True, True, True, False, False, False, False]
    assert scores[4] == scores[5] == 0.0


def test_learned_lexicon_finds_unseen_toxic_texts(spark):
    draw = random.Random(1)
    make = lambda toxic: sentence(draw) + (" vermin " if toxic else " ") + sentence(draw)
    sample = spark.createDataFrame([(make(i % 2), i % 2) for i in range(80)], "text string, label int")
    lexicon = toxicity.learn_lexicon(sample)
    rows = spark.createDataFrame([(make(i % 2), i % 2) for i in range(40)], "text string, label int")
    scored = rows.select("label", toxicity.toxicity(lexicon, F.col("text")).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.label == 1) for r in scored)
    assert toxicity.learn_lexicon(sample.where("label = 0")).weights == {}


def test_insults_of_a_rare_language_are_learned_and_words_of_copies_are_not(spark):
    draw = random.Random(6)
    rows = [(f"{sentence(draw, 9)} {word} {sentence(draw, 9)}", label) for word, label, n in (("vermin", 1, 1500), ("canalla", 1, 25), ("", 0, 1500)) for _ in range(n)]
    rows += [(f"{sentence(draw, 9)} vermin zephyr", 1)] * 60
    weights = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int")).weights
    learned = lambda word: any(word.startswith(stem) for stem in weights)
    assert learned("vermin") and learned("canalla") and not learned("zephyr")


def test_lexicon_counts_leave_a_task_in_small_tables(spark, monkeypatch):
    draw, tables = random.Random(3), []
    sample = spark.createDataFrame([(sentence(draw), i % 2) for i in range(60)], "text string, label int")

    def in_one_task(df, count, schema):
        tables.extend(count(iter([df.toPandas()])))
        return spark.createDataFrame(pd.concat(tables), schema)

    whole = {tuple(r) for r in toxicity._class_counts(sample, toxicity._stems).collect()}
    monkeypatch.setattr(toxicity, "TERMS_HELD", 50)
    monkeypatch.setattr(type(sample), "mapInPandas", in_one_task)
    assert {tuple(r) for r in toxicity._class_counts(sample, toxicity._stems).collect()} == whole
    assert len(tables) > 2 and max(map(len, tables)) < 200


def test_quality_model_on_unseen_texts(spark):
    draw = random.Random(2)
    make = lambda good: sentence(draw) if good else " ".join(["BUY!!"] * 3 + [sentence(draw, 3).upper()] * 9)
    sample = spark.createDataFrame([(make(i % 2), i % 2) for i in range(80)], "text string, label int")
    model = quality_model.learn_quality(sample)
    rows = spark.createDataFrame([(make(i % 2), i % 2) for i in range(40)] + [(None, None), ("", None)], "text string, label int")
    scored = rows.select("label", quality_model.quality(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == (r.label == 1) for r in scored if r.label is not None)


def test_rules_keep_usual_texts_and_drop_odd_ones(spark):
    draw = random.Random(3)
    usual = [" ".join(f"{draw.choice(PLAIN)}{draw.randrange(99)}" for _ in range(200)) for _ in range(120)]
    odd = ["#" * 60 + " " + " ".join(f"$%{i}|<>&*" for i in range(200)), None, "", "few words", "same again " * 100]
    rows = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(usual + odd)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules.judge(rows, ["doc_id"], ["lang", "source"]).collect()}
    assert len(got) == 125 and sum(got[i].kept for i in range(120)) >= 110
    assert not any(got[i].kept for i in range(120, 125))
    assert [got[i].base_failed for i in range(120, 125)] == [False, True, True, True, True]


def test_small_groups_are_judged_by_all_texts_around_them(spark):
    draw = random.Random(4)
    usual = lambda: " ".join(f"{draw.choice(PLAIN)}{draw.randrange(99)}" for _ in range(80))
    junk = lambda: " ".join(f"$%{draw.randrange(999)}|<>&*" for _ in range(80))
    texts = [(usual(), "en", "large") for _ in range(quality_rules.LEAST_GROUP)]
    texts += [(junk(), "en", "rare"), (junk(), "en", "rare"), (junk(), None, None), (usual(), "en", "rare"), (usual(), None, "large")]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id - quality_rules.LEAST_GROUP: r.kept for r in quality_rules.judge(rows, ["doc_id"], ["lang", "source"]).collect()}
    assert len(got) == len(texts) and [got[i] for i in range(5)] == [False, False, False, True, True]


@pytest.mark.parametrize("tail", ["", "</body></html>"])
def test_main_text(spark, tail):
    article = ["Storks &amp; herons of the eastern marsh return each year, as the keepers note.", "They nest in  old\nwillows, and leave again when the first cold nights arrive."]
    page = (
        '<html><head><title>x</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></li>'
        f'<li><a href="/b">News</a></li></ul></nav><article><p>{article[0]}</p><p>{article[1]}</p></article>'
        f'<footer>&copy; example.net</footer>{tail}'
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, "")], "id int, html string")
    got = {r.id: r.text for r in rows.select("id", html_text.extract(F.col("html")).alias("text")).collect()}
    assert got == {1: "\n".join(re.sub(r"\s+", " ", a).replace("&amp;", "&") for a in article), 2: "", 3: ""}


STORY = "The keepers of the marsh count the herons every spring, and write down where each pair nests. " * 3


@pytest.mark.parametrize("start", ["<body>", "", "<noscript><link href=a><body>", "<script>var a;</script><div>"])
def test_head_without_end_tag(start):
    page = f"<!doctype html><html><head><meta charset=utf-8><title>Marsh</title>{start}<p>{STORY}</p>"
    assert html_text.main_text(page) == STORY.strip()
    assert html_text.main_text(f"<head><title>Marsh</title> {STORY}") == STORY.strip()
    assert html_text.main_text(f"<head><noscript><p>{STORY}</p></noscript></head><p>{STORY}</p>") == STORY.strip()


@pytest.mark.parametrize("mark", ["class='has-sidebar'", "class='no-sidebar'", "id=widget role=dialog", "style='display:none'"])
def test_marks_of_the_whole_page_do_not_count(mark):
    page = f"<html {mark}><head><title>Marsh</title></head><body {mark}><div class=entry><p>{STORY}</p></div></body></html>"
    assert html_text.main_text(page) == STORY.strip()


@pytest.mark.parametrize("mark", ["comments", "comment-body", "sidebar", "notice", "advert"])
def test_marks_hold_through_plain_elements_inside(mark):
    aside = "I saw two of them by the old mill last week, and they did not mind the dog at all."
    page = f"<body><div><p>{STORY}</p></div><div class='{mark}'><div><div class=text><p>{aside}</p></div></div></div></body>"
    assert html_text.main_text(page) == STORY.strip()


@pytest.mark.parametrize("mark", ["wrap has-sidebar", "content-sidebar-wrap", "post tag-birds", "widget Blog"])
def test_articles_stay_in_elements_named_for_their_layout(mark):
    assert html_text.main_text(f"<body><div class='{mark}'><div><p>{STORY}</p></div></div></body>") == STORY.strip()


FIELDS = "<input type=hidden name=state><input name=q><button>Go</button>"


@pytest.mark.parametrize("inner", ["<article><p>{}</p></article>", "<div><p>{}</p></div>", "<header>Marsh news</header><div><p>{}</p></div>"])
def test_a_form_around_the_whole_page_is_no_form(inner):
    page = f"<body><form action=/>{FIELDS}{inner.format(STORY + STORY)}</form></body>"
    assert html_text.main_text(page) == (STORY + STORY).strip()


def test_texts_of_real_forms_go():
    form = f"<form><p>Leave your name and we will write to you about every new story from the marsh.</p>{FIELDS}</form>"
    assert html_text.main_text(f"<body><div><p>{STORY}</p></div>{form}</body>") == STORY.strip()


def test_deep_nesting_loses_no_text():
    page = "<body>" + "".join(f"<div>Pair {i} of the herons nests in the old willow by the mill, as the keepers note." for i in range(3000))
    assert html_text.main_text(page).count("\n") == 2999


def test_groups_are_judged_by_their_own_spread(spark):
    draw = random.Random(7)
    marks = lambda n: " ".join(draw.choice(PLAIN) + "," * (draw.random() < n) for _ in range(200))
    # One source hardly varies in its marks, the other does; the same text is odd only in the first.
    texts = [(marks(0.15), "even") for _ in range(250)] + [(marks(draw.uniform(0.02, 0.6)), "uneven") for _ in range(250)]
    odd = marks(0.5)
    rows = [(i, t, "en", s) for i, (t, s) in enumerate([*texts, (odd, "even"), (odd, "uneven")])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.kept for r in quality_rules.judge(table, ["doc_id"], ["lang", "source"]).collect()}
    assert (got[500], got[501]) == (False, True)
    assert sum(got.values()) >= 480


def plain_counts(text):
    """The counts of a text, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count():
    draw = random.Random(8)
    counts = quality_rules.Measures()
    texts = ["", " \n\t", "a", "a b c", "a b c a b c a b", "x\u00a0y \x1c z\n\nx\u00a0y \x1c z\n#|<é漢🙂"]
    texts += ["".join(draw.choices(["ab", "c", "#", "\n", " ", "  ", "é"], k=90)) for _ in range(200)]
    for text in texts:
        assert counts(text)[:5] == plain_counts(text)
