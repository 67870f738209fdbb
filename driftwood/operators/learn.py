"""Models trained and applied as distributed Spark jobs.

* :func:`train_category_model` / :func:`predict_categories`: multinomial naive
  Bayes over per-term feature values, fitted with two aggregations (value per
  term and category, total per category) and applied with one join on term:
  documents stay where they are and get the model, one row per term.
* :func:`status_classifier`: a Spark ML random forest on speed, course and heading.
* :func:`spherical_kmeans`: k-means on unit-length sparse term vectors with
  cosine similarity; documents stay where they are and each round sends them
  the centroids, one row per term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.operators.common import dealt_evenly
from driftwood.storage import checkpoint_root


def train_category_model(doc_term_weights: DataFrame, doc_categories: DataFrame, alpha: float = 0.1) -> dict:
    """Fit multinomial naive Bayes: ``{"terms": (term_id, category, gain), "categories": (category, base, norm)}``.

    ``doc_term_weights`` holds ``(doc_id, term_id, weight)`` of training
    documents (on tf-idf corpora, presence plus weight works far better than
    the raw weight), and
    ``doc_categories`` their distinct ``(doc_id, category)`` labels; a
    document with several categories counts for each.  A score is
    ``base + total_weight * norm + sum over shared terms of weight * gain``:
    ``base`` is the log prior, ``norm`` the log likelihood of a term never seen
    with the category, and ``gain`` what a seen term adds to it, so only
    categories sharing a term with a document need to be joined.
    """
    labelled = doc_term_weights.join(doc_categories, "doc_id")
    vocab = doc_term_weights.select("term_id").distinct().agg(F.count("*")).scalar()
    n_docs = doc_categories.select("doc_id").distinct().agg(F.count("*")).scalar()
    tc = labelled.groupBy("term_id", "category").agg(F.sum("weight").alias("w_tc"))
    cat_w = labelled.groupBy("category").agg(F.sum("weight").alias("w_c"))
    prior = doc_categories.groupBy("category").agg(F.count("*").alias("n_c"))
    a = F.lit(alpha)
    cats = prior.join(cat_w, "category").select(
        "category",
        F.log(F.col("n_c") / n_docs).alias("base"),
        F.log(a / (F.col("w_c") + a * vocab)).alias("norm"),
    )
    terms = tc.select("term_id", "category", F.log1p(F.col("w_tc") / a).alias("gain"))
    return {"terms": terms, "categories": cats}


def predict_categories(model: dict, doc_term_weights: DataFrame) -> DataFrame:
    """``(doc_id, predicted, score)``: best category and its posterior share among all categories.

    A document without a known term is judged by its length and the
    categories' sizes.  Categories are few, so they travel as one list.  Every
    task gets the gains of all terms, with categories as places in that list:
    bounded by the vocabulary and the categories, not by the documents.
    """
    every = model["categories"].agg(F.array_sort(F.collect_list(F.struct("category", "base", "norm"))).alias("every"))
    places = every.select(F.posexplode("every.category").alias("place", "category"))
    listed = model["terms"].join(F.broadcast(places), "category").groupBy("term_id").agg(F.collect_list(F.struct("place", "gain")).alias("by"))
    listed = listed.select("term_id", F.col("by.place").alias("place"), F.col("by.gain").alias("gain"))
    totals = doc_term_weights.groupBy("doc_id").agg(F.sum("weight").alias("w_d"))
    gains = (
        doc_term_weights.join(F.broadcast(listed), "term_id")
        .select("doc_id", "weight", F.inline(F.arrays_zip("place", "gain")))
        .groupBy("doc_id", "place")
        .agg(F.sum(F.col("weight") * F.col("gain")).alias("g"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("place", "g"))).alias("gains"))
    )

    def scored(c, place):
        gain = F.coalesce(F.try_element_at("gains", place), F.lit(0.0))
        return F.struct((c["base"] + F.col("w_d") * c["norm"] + gain).alias("s"), c["category"].alias("category"))

    scores = totals.join(gains, "doc_id", "left").withColumn("every", every.scalar())
    scores = scores.select("doc_id", F.transform("every", scored).alias("scores")).withColumn("best", F.array_max("scores"))
    total = F.aggregate("scores", F.lit(0.0), lambda sum_, c: sum_ + F.exp(c["s"] - F.col("best.s")))
    return scores.select("doc_id", F.col("best.category").alias("predicted"), (1 / total).alias("score"))


def status_classifier(train: DataFrame, test: DataFrame, features=("sog", "cog", "heading"), seed: int = 7) -> DataFrame:
    """Fit a random forest for ``status`` on ``train`` and return ``test`` with ``predicted``.

    Missing feature values are encoded as -1 plus an indicator, so rows
    with NULLs still train and predict.  Training keeps its rows in memory, hence
    the even partitions, and reads ``train`` several times: pass a stored table.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    def encode(df: DataFrame) -> DataFrame:
        cols = []
        for c in features:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"f_{c}"))
            cols.append(F.col(c).isNull().cast("double").alias(f"m_{c}"))
        return df.select("*", *cols)

    names = [p + c for c in features for p in ("f_", "m_")]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=20, maxDepth=8, maxBins=64, seed=seed
    )
    rows = dealt_evenly(train.select("status", *features))
    model = Pipeline(stages=[assembler, forest]).fit(encode(rows).withColumn("label", F.col("status").cast("double")))
    return model.transform(encode(test)).withColumn("predicted", F.col("prediction").cast("int"))


def spherical_kmeans(vectors: DataFrame, k: int = 20, least_gain: float = 1e-6) -> DataFrame:
    """Cluster unit-normalised sparse vectors ``(doc_id, term_id, weight)`` by cosine.

    Seeds are the ``k`` documents with the smallest hash of their id.  Each
    round assigns every document to the centroid with the largest dot product
    (over shared terms) and recomputes centroids as normalised means,
    until the summed similarity rises by no more than its ``least_gain`` share.
    Returns ``(doc_id, cluster, similarity)``; a document sharing no term with
    any centroid gets cluster -1.
    """
    checkpoint_root(vectors.sparkSession)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm")
    listed = vectors.groupBy("doc_id").agg(F.collect_list(F.struct("term_id", "weight")).alias("terms"), norm)
    unit = F.transform("terms", lambda t: F.struct(t["term_id"].alias("term_id"), (t["weight"] / F.col("norm")).alias("weight")))
    docs = listed.filter("norm > 0").select("doc_id", F.filter(unit, lambda t: t["weight"] > 0).alias("terms"))
    docs = docs.filter(F.size("terms") > 0).checkpoint(eager=True)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    seeds = docs.select("doc_id").orderBy(*order).limit(k).withColumn("cluster", F.row_number().over(Window.orderBy(*order)) - 1)
    centroids = docs.join(F.broadcast(seeds), "doc_id").select("cluster", F.inline("terms"))
    total, before = 0.0, -1.0
    while total > before * (1 + least_gain):
        # One row per term with its weight in every cluster: bounded by the vocabulary, not by the documents.
        weights = centroids.groupBy("term_id").agg(*(F.sum(F.when(F.col("cluster") == i, F.col("weight"))).alias(f"c{i}") for i in range(k)))
        dots = docs.select("doc_id", F.inline("terms")).join(F.broadcast(weights), "term_id").groupBy("doc_id").agg(
            *(F.sum(F.col("weight") * F.col(f"c{i}")).alias(f"c{i}") for i in range(k))
        )
        best = F.array_max(F.array(*(F.when(F.col(f"c{i}").isNotNull(), F.struct(F.col(f"c{i}").alias("sim"), F.lit(-i).alias("cluster"))) for i in range(k))))
        assign = dots.select("doc_id", best.alias("best")).select("doc_id", (-F.col("best.cluster")).alias("cluster"), F.col("best.sim").alias("similarity"))
        assign = assign.checkpoint(eager=True)
        total, before = assign.agg(F.coalesce(F.sum("similarity"), F.lit(0.0))).first()[0], total
        sums = docs.join(assign.select("doc_id", "cluster"), "doc_id").select("cluster", F.inline("terms")).groupBy("cluster", "term_id").agg(
            F.sum("weight").alias("weight")
        )
        sums = sums.checkpoint(eager=True)
        lengths = sums.groupBy("cluster").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
        centroids = sums.join(F.broadcast(lengths), "cluster").select("cluster", "term_id", (F.col("weight") / F.col("length")).alias("weight"))
    return docs.select("doc_id").join(assign, "doc_id", "left").select(
        "doc_id", F.coalesce("cluster", F.lit(-1)).alias("cluster"), F.coalesce("similarity", F.lit(0.0)).alias("similarity")
    )
