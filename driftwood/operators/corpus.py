"""Term/category analytics over the parsed corpus relations.

Inputs are the parser outputs: ``assignments(category, doc_id)``,
``doc_terms(doc_id, term_id)`` and ``stems(term_id, stem)``.  Counts are of
rows, as the original job counts them: a repeated input row counts again, so
a Jaccard score can exceed 1 or turn negative; the ``*_distinct`` variants
count documents as sets.

Plan shape: both sides of the document join are first reduced to
``(doc_id, key, multiplicity)`` with map-side combining, so a document that is
repeated many times costs its distinct terms, not its copies; marginal counts
are taken from the same reduced rows (one scan per input) and Spark chooses a
broadcast only when the measured side is under its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.values import guarded_ratio, short_double_text
from driftwood.operators.common import top_n_per_group


# The explicit NOT NULL filters equal the ones a join on doc_id infers, so the
# joined and the marginal branch share one exchange and the input is read once.
def _doc_term_multiplicity(doc_terms: DataFrame) -> DataFrame:
    return (
        doc_terms.filter(F.col("doc_id").isNotNull() & F.col("term_id").isNotNull())
        .groupBy("doc_id", "term_id")
        .agg(F.count("*").alias("_nt"))
    )


def _doc_category_multiplicity(assignments: DataFrame) -> DataFrame:
    return (
        assignments.filter(F.col("doc_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("doc_id", "category")
        .agg(F.count("*").alias("_nc"))
    )


def category_doc_counts(assignments: DataFrame) -> DataFrame:
    """``(category, n_category)``: assignment rows per category text."""
    return assignments.groupBy("category").agg(F.count("*").alias("n_category"))


def term_doc_counts(doc_terms: DataFrame) -> DataFrame:
    """``(term_id, n_term)``: (document, term) rows per term text."""
    return doc_terms.groupBy("term_id").agg(F.count("*").alias("n_term"))


def term_category_cooccurrence(doc_terms: DataFrame, assignments: DataFrame) -> DataFrame:
    """``(term_id, category, n_both)``: pairs of a term row and a category row of one document.

    Only pairs that share a document appear; repeated rows multiply.
    """
    t = _doc_term_multiplicity(doc_terms)
    c = _doc_category_multiplicity(assignments)
    return (
        t.join(c, "doc_id")
        .groupBy("term_id", "category")
        .agg(F.sum(F.col("_nt") * F.col("_nc")).alias("n_both"))
    )


def term_category_grid(doc_terms: DataFrame, assignments: DataFrame) -> DataFrame:
    """``(term_id, category)`` for every distinct term and every distinct category.

    The output is the full product by definition (terms x categories rows);
    Spark broadcasts the category side when its measured size allows.
    """
    terms = doc_terms.select("term_id").distinct()
    cats = assignments.select("category").distinct()
    return terms.crossJoin(cats)


def _jaccard_from_counts(cooc: DataFrame, n_term: DataFrame, n_cat: DataFrame, stems: DataFrame) -> DataFrame:
    terms = n_term.join(stems, "term_id")
    return (
        cooc.join(terms, "term_id")
        .join(n_cat, "category")
        .withColumn("jaccard", guarded_ratio("n_both", "n_term", "n_category"))
    )


def term_category_jaccard(doc_terms: DataFrame, assignments: DataFrame, stems: DataFrame) -> DataFrame:
    """``(category, stem, jaccard)`` for every co-occurring term and category.

    ``jaccard = n_both / (n_term + n_category - n_both)``, 0.0 on a zero
    denominator; the term is replaced by each of its dictionary stems (a term
    missing from the dictionary drops out, one with two entries gives two rows).
    """
    t = _doc_term_multiplicity(doc_terms)
    c = _doc_category_multiplicity(assignments)
    cooc = t.join(c, "doc_id").groupBy("term_id", "category").agg(
        F.sum(F.col("_nt") * F.col("_nc")).alias("n_both")
    )
    n_term = t.groupBy("term_id").agg(F.sum("_nt").alias("n_term"))
    n_cat = c.groupBy("category").agg(F.sum("_nc").alias("n_category"))
    return _jaccard_from_counts(cooc, n_term, n_cat, stems).select("category", "stem", "jaccard")


def jaccard_report_lines(scores: DataFrame) -> DataFrame:
    """``line`` = ``<category>;<stem>;<jaccard>`` with Java-style shortest doubles."""
    return scores.select(
        F.concat(
            F.lit("<"), F.col("category"), F.lit(">;<"), F.col("stem"), F.lit(">;<"),
            short_double_text("jaccard"), F.lit(">"),
        ).alias("line")
    )


def parse_jaccard_report(lines: DataFrame, col: str = "line") -> DataFrame:
    """Inverse of :func:`jaccard_report_lines`: split at the literal ``>;<`` separators."""
    body = F.expr(f"substring({col}, 2, length({col}) - 2)")
    parts = F.split(body, ">;<")
    n = F.size(parts)
    # The stem may itself hold '>;<'; category is the first part, score the last.
    return lines.select(
        F.get(parts, 0).alias("category"),
        F.array_join(F.slice(parts, 2, n - 2), ">;<").alias("stem"),
        F.get(parts, n - 1).cast("double").alias("jaccard"),
    )


def term_category_jaccard_distinct(doc_terms: DataFrame, assignments: DataFrame, stems: DataFrame) -> DataFrame:
    """Jaccard with documents counted as sets: ``(category, term_id, stem, jaccard)``."""
    t = doc_terms.select("doc_id", "term_id").distinct()
    c = assignments.select("doc_id", "category").distinct()
    s = stems.select("term_id", "stem").distinct()
    cooc = t.join(c, "doc_id").groupBy("term_id", "category").agg(F.count("*").alias("n_both"))
    return _jaccard_from_counts(cooc, term_doc_counts(t), category_doc_counts(c), s).select(
        "category", "term_id", "stem", "jaccard"
    )


def term_category_jaccard_full_grid(doc_terms: DataFrame, assignments: DataFrame, stems: DataFrame) -> DataFrame:
    """Jaccard over the whole term x category grid, 0.0 where nothing is shared.

    ``(category, term_id, stem, jaccard)``; terms without a stem drop out.
    """
    t = _doc_term_multiplicity(doc_terms)
    c = _doc_category_multiplicity(assignments)
    cooc = t.join(c, "doc_id").groupBy("term_id", "category").agg(
        F.sum(F.col("_nt") * F.col("_nc")).alias("n_both")
    )
    n_term = t.groupBy("term_id").agg(F.sum("_nt").alias("n_term"))
    n_cat = c.groupBy("category").agg(F.sum("_nc").alias("n_category"))
    grid = n_term.join(stems, "term_id").crossJoin(n_cat)
    return (
        grid.join(cooc, ["term_id", "category"], "left")
        .withColumn("n_both", F.coalesce("n_both", F.lit(0)))
        .select("category", "term_id", "stem", guarded_ratio("n_both", "n_term", "n_category").alias("jaccard"))
    )


def top_stems_per_category(scores_distinct: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` rows per category by jaccard desc, stem asc, term_id asc."""
    ranked = top_n_per_group(
        scores_distinct,
        ["category"],
        [F.col("jaccard").desc(), F.col("stem").asc(), F.col("term_id").asc()],
        n,
        spread=["term_id"],
    )
    return ranked.select("category", "rank", "stem", "term_id", "jaccard")


def top_jaccard_pairs(scores: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest scores (jaccard desc, category, stem), ranked 1..n."""
    top = scores.orderBy(F.col("jaccard").desc(), "category", "stem").limit(n)
    # A window over the n kept rows only.
    w = Window.orderBy(F.col("jaccard").desc(), "category", "stem")
    return top.select(F.row_number().over(w).alias("rank"), "category", "stem", "jaccard")


def category_jaccard_summary(scores: DataFrame) -> DataFrame:
    """Per category: scored rows, mean and largest jaccard, rows above 0.5."""
    return scores.groupBy("category").agg(
        F.count("*").alias("n_pairs"),
        F.avg("jaccard").alias("mean_jaccard"),
        F.max("jaccard").alias("max_jaccard"),
        F.count_if(F.col("jaccard") > 0.5).alias("n_above_half"),
    )


def category_hierarchy(assignments: DataFrame, share: float = 0.95, min_docs: int = 5) -> DataFrame:
    """``(category, parent, n_docs, n_shared)``: the smallest category around each category.

    A category contains another if it has more documents and at least
    ``share`` of the other's.  Of several, the one with the fewest documents is
    the parent, then the one with the smallest text.  Pairs are formed within a
    document, from its distinct categories, and counted with partial sums.
    """
    held = assignments.filter("category is not null and doc_id is not null").groupBy("doc_id").agg(F.collect_set("category").alias("held"))
    pairs = held.select("held", F.explode("held").alias("category")).select("category", F.explode("held").alias("parent"))
    pairs = pairs.groupBy("category", "parent").agg(F.count("*").alias("n_shared"))
    # A category shares all its documents with itself.
    sizes = pairs.filter("category = parent").select("category", F.col("n_shared").alias("n_docs"))
    around = pairs.join(sizes, "category").join(sizes.select(F.col("category").alias("parent"), F.col("n_docs").alias("n_parent")), "parent")
    # In whole numbers, as 0.95 * 20 is not 19 as a double.
    enough = F.col("n_shared") * 1000 >= F.col("n_docs") * round(share * 1000)
    around = around.filter((F.col("n_parent") > F.col("n_docs")) & enough & (F.col("n_docs") >= min_docs))
    smallest = F.min_by(F.struct("parent", "n_docs", "n_shared"), F.struct("n_parent", "parent"))
    return around.groupBy("category").agg(smallest.alias("p")).select("category", "p.*")


def category_pair_overlap(assignments: DataFrame) -> DataFrame:
    """``(category_a, category_b, n_shared, jaccard)`` for category pairs sharing documents.

    Works on distinct (category, doc) rows, so a document contributes at most
    one pair per two distinct categories it carries.
    """
    c = assignments.select("category", "doc_id").distinct()
    sizes = c.groupBy("category").agg(F.count("*").alias("n"))
    a = c.select(F.col("category").alias("category_a"), "doc_id")
    b = c.select(F.col("category").alias("category_b"), "doc_id")
    pairs = (
        a.join(b, "doc_id")
        .filter(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count("*").alias("n_shared"))
    )
    sa = sizes.select(F.col("category").alias("category_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("category").alias("category_b"), F.col("n").alias("n_b"))
    return (
        pairs.join(sa, "category_a")
        .join(sb, "category_b")
        .select(
            "category_a",
            "category_b",
            "n_shared",
            (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("jaccard"),
        )
    )


def term_category_pmi(doc_terms: DataFrame, assignments: DataFrame) -> DataFrame:
    """Pointwise mutual information over documents present in both inputs.

    ``pmi = ln(n_tc * N / (n_t * n_c))`` for every (term, category) with n_tc > 0.
    """
    t = doc_terms.select("doc_id", "term_id").distinct()
    c = assignments.select("doc_id", "category").distinct()
    docs = t.select("doc_id").distinct().join(c.select("doc_id").distinct(), "doc_id")
    t = t.join(docs, "doc_id", "left_semi")
    c = c.join(docs, "doc_id", "left_semi")
    n_docs = docs.agg(F.count("*").alias("N"))
    n_t = t.groupBy("term_id").agg(F.count("*").alias("n_t"))
    n_c = c.groupBy("category").agg(F.count("*").alias("n_c"))
    n_tc = t.join(c, "doc_id").groupBy("term_id", "category").agg(F.count("*").alias("n_tc"))
    return (
        n_tc.join(n_t, "term_id")
        .join(n_c, "category")
        .select(
            "term_id",
            "category",
            "n_tc",
            F.ln(F.col("n_tc") * n_docs.scalar() / (F.col("n_t") * F.col("n_c"))).alias("pmi"),
        )
    )


def term_idf_recomputed(vector_docs: DataFrame, doc_terms: DataFrame, stems_with_idf: DataFrame) -> DataFrame:
    """``(term_id, df, idf, dictionary_idf)`` with ``idf = ln(N / df)``.

    ``vector_docs`` holds the doc_id of every valid vector line (id-only lines
    included) and defines N.  ``dictionary_idf`` is NULL unless every
    dictionary row of the term carries the same readable value.
    """
    n_docs = vector_docs.select("doc_id").distinct().agg(F.count("*").alias("N"))
    df_ = doc_terms.select("doc_id", "term_id").distinct().groupBy("term_id").agg(F.count("*").alias("df"))
    d = stems_with_idf.withColumn("v", F.col("idf").try_cast("double")).groupBy("term_id").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("n"), F.count("v").alias("nv")
    )
    d = d.select(
        "term_id",
        F.when((F.col("n") == F.col("nv")) & (F.col("lo") == F.col("hi")), F.col("lo")).alias("dictionary_idf"),
    )
    return df_.join(d, "term_id", "left").select(
        "term_id", "df", F.ln(n_docs.scalar() / F.col("df")).alias("idf"), "dictionary_idf"
    )


def missing_stem_terms(doc_terms: DataFrame, stems: DataFrame) -> DataFrame:
    """Terms used in vectors with no dictionary row (exact text), with their n_term."""
    return term_doc_counts(doc_terms).join(stems.select("term_id"), "term_id", "left_anti")


def dictionary_conflicts(stems: DataFrame) -> DataFrame:
    """``(kind, value, n_rows, members)``: ids with several rows, stems with several ids."""
    by_id = (
        stems.groupBy("term_id")
        .agg(F.count("*").alias("n_rows"), F.array_sort(F.collect_set("stem")).alias("members"))
        .filter(F.col("n_rows") > 1)
        .select(F.lit("id_repeated").alias("kind"), F.col("term_id").alias("value"), "n_rows", "members")
    )
    by_stem = (
        stems.groupBy("stem")
        .agg(F.count("*").alias("n_rows"), F.array_sort(F.collect_set("term_id")).alias("members"))
        .filter(F.size("members") > 1)
        .select(F.lit("stem_shared").alias("kind"), F.col("stem").alias("value"), "n_rows", "members")
    )
    return by_id.unionByName(by_stem)


def orphan_documents(assignments: DataFrame, vector_docs: DataFrame) -> DataFrame:
    """Documents in only one input: side ``no_vector`` or ``no_category``."""
    a = assignments.select("doc_id").distinct().withColumn("_a", F.lit(True))
    v = vector_docs.select("doc_id").distinct().withColumn("_v", F.lit(True))
    both = a.join(v, "doc_id", "full")
    return both.filter(F.col("_a").isNull() | F.col("_v").isNull()).select(
        "doc_id", F.when(F.col("_v").isNull(), F.lit("no_vector")).otherwise(F.lit("no_category")).alias("side")
    )


def corpus_cardinalities(doc_terms: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row: vocabulary size, category count, grid size, documents in both inputs."""
    spark = doc_terms.sparkSession
    n_terms = doc_terms.select("term_id").distinct().agg(F.count("*"))
    n_cats = assignments.select("category").distinct().agg(F.count("*"))
    shared = (
        doc_terms.select("doc_id").distinct()
        .join(assignments.select("doc_id").distinct(), "doc_id")
        .agg(F.count("*"))
    )
    return spark.range(1).select(
        n_terms.scalar().alias("n_terms"),
        n_cats.scalar().alias("n_categories"),
        (n_terms.scalar() * n_cats.scalar()).alias("n_grid"),
        shared.scalar().alias("n_shared_docs"),
    )


def distinct_row_counts(relations: dict[str, DataFrame]) -> DataFrame:
    """``(relation, n_rows, n_distinct)`` for each named DataFrame (all columns compared)."""
    out = None
    for name, df in relations.items():
        counted = df.groupBy(*df.columns).agg(F.count("*").alias("_n")).agg(
            F.sum("_n").cast("bigint").alias("n_rows"), F.count("*").alias("n_distinct")
        )
        part = counted.select(F.lit(name).alias("relation"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_distinct")
        out = part if out is None else out.unionByName(part)
    return out


def category_term_centroids(first_lines: DataFrame, vector_docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Mean term weight per category: ``(category, term_id, n_docs, mean_weight)``.

    ``first_lines`` holds ``(doc_id, term_id, weight)`` of each document's
    first valid vector line and ``vector_docs`` every document with a valid
    line; documents need an assignment too.  Absent terms count as 0, rows
    with mean_weight 0 are left out.
    """
    cats = assignments.select("category", "doc_id").distinct()
    cats = cats.join(vector_docs.select("doc_id"), "doc_id", "left_semi")
    n_docs = cats.groupBy("category").agg(F.count("*").alias("n_docs"))
    sums = (
        first_lines.join(cats, "doc_id")
        .groupBy("category", "term_id")
        .agg(F.sum("weight").alias("_w"))
    )
    return (
        sums.join(n_docs, "category")
        .select("category", "term_id", "n_docs", (F.col("_w") / F.col("n_docs")).alias("mean_weight"))
        .filter(F.col("mean_weight") > 0)
    )


def approx_distinct_terms_per_category(doc_terms: DataFrame, assignments: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated vocabulary size per category from mergeable HLL sketches.

    One sketch per document, then a union per category: the join moves one
    sketch per (document, category) instead of every (term, category) pair.
    """
    sketches = doc_terms.groupBy("doc_id").agg(F.hll_sketch_agg("term_id", lg_k).alias("_sk"))
    cats = assignments.select("category", "doc_id").distinct()
    return (
        sketches.join(cats, "doc_id")
        .groupBy("category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_sk", True)).alias("est_terms"))
    )

