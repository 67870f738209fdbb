"""Drawing bounded training samples from labelled documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, per_class: int, text: str = "text") -> DataFrame:
    """Up to ``per_class`` texts of either class (label 0 and 1), as ``text`` and ``label``.

    Labels are drawn in the order of a hash of ``key``, so the sample is the
    same on every run; only the drawn texts are then read.  Null texts count
    as empty, null or other labels are left out.
    """
    order = F.xxhash64(F.lit("sample"), key)
    drawn = [labels.where(F.col(label) == c).select(key, F.col(label).alias("label")).orderBy(order, key).limit(per_class) for c in (0, 1)]
    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(reduce(DataFrame.unionAll, drawn), key).select("text", "label")
