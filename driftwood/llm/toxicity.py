"""Toxicity of texts by a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits standing for
letters replaced, everything else a word border.  One Aho-Corasick automaton
then finds all stems of the lexicon at word starts, and the phrases in which a
stem is harmless.  The summed weights are normalised by the text's length.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digits and signs written for letters, then Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("01345789@$", "oieastbgas")) | dict(zip("авеіјкмнорсѕтухԁ", "abeijkmhopcstyxd")) | dict(
    zip("αβεικνορτυχ", "abeikvoptux")
)
#: Shortest and longest stems that are learned.
STEM_SIZES = range(4, 13)
#: A task hands on its counts once it holds this many different terms.
TERMS_HELD = 20_000


def folding_table() -> dict[int, str]:
    """What each character up to U+FFEF becomes, after lower-casing; letters without a rule stay."""
    table = {}
    for code in range(0xFFF0):
        char = chr(code)
        plain = unicodedata.normalize("NFKD", char)[0].lower()
        if char in LOOK_ALIKES:
            table[code] = LOOK_ALIKES[char]
        elif not char.isalnum():
            table[code] = " "
        elif plain != char and plain.isascii():
            table[code] = LOOK_ALIKES.get(plain, plain)
    return table


FOLDING = folding_table()


def fold(text: str | None) -> str:
    """The text in folded words, each with a space before it; "" for null."""
    return f" {(text or '').lower().translate(FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """Weighted stems, harmless phrases, and the weight per length at which the score is 0.5."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    half: float = 0.5

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(" " + fold(stem).strip(), (len(fold(stem).strip()) + 1, weight))
        for phrase in self.exceptions:
            if words := fold(phrase).split():
                found.add_word(f" {' '.join(words)} ", (len(" ".join(words)) + 2, None))
        found.make_automaton()
        return found


def hits(automaton: ahocorasick.Automaton, folded: str) -> list[tuple[int, float]]:
    """Start and weight of every stem that no harmless phrase covers."""
    found, harmless = [], []
    for end, (size, weight) in automaton.iter(folded) if len(automaton) else ():
        (harmless if weight is None else found).append((end - size + 1, end, weight))
    return [(a, w) for a, b, w in found if not any(x <= a and b <= y for x, y, _ in harmless)]


def density(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Weight of the hits over the logarithm of the text's length in words."""
    folded = fold(text)
    total = sum(weight for _, weight in hits(automaton, folded))
    return total / math.log2(2 + folded.count(" ")) if total > 0 else 0.0


def toxicity(lexicon: Lexicon, text: Column) -> Column:
    """Score from 0 to 1 of every whole text; 0 for texts without a hit, empty or null."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            found = np.array([density(automaton, t) for t in texts], float)
            yield pd.Series(found / (found + lexicon.half))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)


def _class_counts(sample: DataFrame, terms) -> DataFrame:
    """Texts of either class that hold each term; ``terms`` maps an iterator of texts to sets of terms."""

    def table(toxic: Counter, clean: Counter) -> pd.DataFrame:
        rows = [(t, toxic[t], clean[t]) for t in toxic.keys() | clean.keys()]
        return pd.DataFrame(rows, columns=["term", "toxic", "clean"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for found, label in zip(terms(batch["text"]), batch["label"]):
                (toxic if label == 1 else clean).update(found)
                if len(toxic) + len(clean) >= TERMS_HELD:
                    yield table(toxic, clean)
                    toxic, clean = Counter(), Counter()
            yield table(toxic, clean)

    counts = sample.mapInPandas(count, "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _stems(texts) -> Iterator[set[str]]:
    for text in texts:
        words = set(fold(text).split())
        yield {w[:n] for w in words for n in STEM_SIZES if len(w) >= n}


def learn_lexicon(
    sample: DataFrame,
    least_texts: int = 3,
    least_share: float = 0.02,
    enough_texts: int = 20,
    least_weight: float = 3.0,
    most_stems: int = 20_000,
) -> Lexicon:
    """Learn stems, harmless phrases and the threshold from texts with a ``label`` (1: toxic).

    A stem's weight is the log ratio of the shares of toxic and of clean texts
    that hold it; copies of a text count once.  Stems in fewer than
    ``least_texts`` toxic texts, or in a smaller share of them than
    ``least_share`` (such as the odd words of near copies), are left out, but
    ``enough_texts`` do for a stem of a rare language, whatever their share.
    Stems under ``least_weight`` are left out as well; ``most_stems`` bounds the lexicon.  Of stems
    that begin alike, the longest that still covers the same texts is taken.
    With no labelled text of one class the lexicon is empty and all scores 0.
    """
    sample = sample.dropDuplicates(["text", "label"])
    size = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(size) < 2:
        return Lexicon({})
    weight = F.log((F.col("toxic") + 0.5) / (size[1] + 1)) - F.log((F.col("clean") + 0.5) / (size[0] + 1))
    least = max(least_texts, min(enough_texts, least_share * size[1]))
    counts = _class_counts(sample, _stems).where(F.col("toxic") >= least).withColumn("weight", weight)
    rows = counts.where(F.col("weight") >= least_weight).orderBy(F.desc("toxic"), "term").limit(most_stems).collect()
    texts = {row["term"]: row["toxic"] for row in rows}
    outlasted = {t[:-1] for t in texts if texts[t] >= 0.95 * texts.get(t[:-1], 0)}
    weights: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: len(r["term"])):
        term = row["term"]
        if term not in outlasted and not any(term[:n] in weights for n in range(len(term))):
            weights[term] = row["weight"]
    lexicon = Lexicon(weights)

    def contexts(texts) -> Iterator[set[str]]:
        automaton = lexicon.automaton()
        for text in texts:
            folded = " ".join(["", *fold(text).split(), ""])
            found = set()
            for start, _ in hits(automaton, folded):
                before, (word, *after) = folded[:start].rsplit(" ", 1)[-1], folded[start + 1 :].split(" ", 2)[:2]
                found |= {f"{before} {word}", f"{word} {after[0]}"}
            yield found

    harmless = _class_counts(sample, contexts).where((F.col("toxic") == 0) & (F.col("clean") >= least_texts))
    exceptions = tuple(row["term"].strip() for row in harmless.orderBy(F.desc("clean"), "term").limit(most_stems).collect())
    lexicon = Lexicon(weights, tuple(e for e in exceptions if " " in e))
    return Lexicon(weights, lexicon.exceptions, _half(sample, lexicon))


def _half(sample: DataFrame, lexicon: Lexicon) -> float:
    """The density that best parts the classes (the lowest such, between two seen values)."""
    one = Lexicon(lexicon.weights, lexicon.exceptions, 1.0)
    scored = sample.select(toxicity(one, F.col("text")).alias("score"), "label").toPandas().sort_values("score")
    seen, label = (scored["score"] / (1 - scored["score"])).to_numpy(), scored["label"].to_numpy()
    right = np.cumsum(label == 0) / max(1, (label == 0).sum()) - np.cumsum(label == 1) / max(1, (label == 1).sum())
    last = np.append(np.diff(seen) > 0, False)
    if not last.any():
        return 1.0
    cut = int(np.where(last, right, -1).argmax())
    return float((seen[cut] + seen[cut + 1]) / 2)
