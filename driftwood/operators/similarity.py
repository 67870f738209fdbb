"""Exact set-similarity join by prefix filtering.

For a Jaccard threshold t, order each document's distinct terms from rarest
to most common.  Two sets with Jaccard >= t must share a
term within the first ``|A| - ceil(t * |A|) + 1`` terms of each set, so
candidate pairs are only those sharing such a prefix term.  Pairs whose
sizes differ by more than the threshold allows are dropped, and so are pairs
whose parities do: every term flips one bit of a set's parity, so two sets
differ in at least as many terms as bits.  What is left is compared exactly.
Prefixes hold rare terms, so the posting lists that
are joined stay short.  Nothing is sampled or capped:
every pair at or above the threshold is found and its similarity is exact.
Documents with identical term sets are collapsed first, so the join and the
exact verification run over distinct sets only.  A set's terms stay together
in one row, which is what keeps the shuffles near the size of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.storage import new_work_dir

#: Counters that rank terms by frequency; terms that share one rank alike, which only lengthens lists.
COUNTERS = 1 << 16
#: The 64-bit words of a set's parity.
WORDS = ("parity_0", "parity_1")
#: What rounding may take from a product with the threshold.
ROUNDING = 1e-9


def _counter(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(COUNTERS)).cast("int")


def _parity(terms: str, seed: int) -> Column:
    """64 bits, each telling whether an odd number of terms hash to it."""
    bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(t, F.lit(seed)), F.lit(64)).cast("int"))
    return F.aggregate(terms, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(bit(t)))


def _counts(sets: DataFrame) -> Column:
    """How many sets hold the terms of each counter, as one list."""
    counted = sets.select(F.explode("terms").alias("term")).groupBy(_counter(F.col("term")).alias("id")).agg(F.count("*").alias("n"))
    every = sets.sparkSession.range(COUNTERS).join(counted, "id", "left").select("id", F.coalesce("n", F.lit(0)).alias("n"))
    return every.agg(F.array_sort(F.collect_list(F.struct("id", "n")))["n"]).scalar()


def _similar_distinct_sets(sets: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Prefix-filter join over ``(set_id, terms)`` rows of pairwise distinct sets."""
    ranked = F.transform("terms", lambda t: F.struct(F.get(F.col("counts"), _counter(t)).alias("n"), t.alias("term")))
    n = F.size("terms")
    prefix = F.slice(F.array_sort(ranked)["term"], 1, n - F.ceil(threshold * n - ROUNDING).cast("int") + 1)
    parity = [_parity("terms", seed).alias(word) for seed, word in enumerate(WORDS)]
    first = sets.withColumn("counts", _counts(sets)).select("set_id", n.alias("n"), *parity, F.explode(prefix).alias("term_id"))
    side = lambda s: first.select("term_id", *(F.col(c).alias(f"{c}_{s}") for c in first.columns if c != "term_id"))
    # Of n_a + n_b terms, sets at the threshold differ in at most this many.
    differing = (1 - threshold) / (1 + threshold) * (F.col("n_a") + F.col("n_b")) + ROUNDING
    likely = F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b") - ROUNDING
    for word in WORDS:
        likely &= F.bit_count(F.col(f"{word}_a").bitwiseXOR(F.col(f"{word}_b"))) <= differing
    pairs = side("a").join(side("b"), "term_id").filter((F.col("set_id_a") < F.col("set_id_b")) & likely)
    pairs = _kept(pairs.select(F.col("set_id_a").alias("set_a"), F.col("set_id_b").alias("set_b")).distinct(), f"{folder}/candidates")

    terms = lambda s: sets.select(F.col("set_id").alias(f"set_{s}"), F.col("terms").alias(f"terms_{s}"))
    both = F.size(F.array_intersect("terms_a", "terms_b"))
    similarity = both / (F.size("terms_a") + F.size("terms_b") - both)
    exact = pairs.join(terms("a"), "set_a").join(terms("b"), "set_b").select("set_a", "set_b", similarity.alias("similarity"))
    return exact.filter(F.col("similarity") >= threshold)


def _kept(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def similar_sets(doc_terms: DataFrame, threshold: float = 0.95, min_terms: int = 5) -> DataFrame:
    """``(doc_a, doc_b, similarity)`` with doc_a < doc_b and Jaccard similarity >= threshold.

    ``doc_terms`` holds ``(doc_id, term_id)`` rows (repeats allowed); documents
    with fewer than ``min_terms`` distinct terms are left out.  Documents with
    identical term sets are first collapsed to one set (keyed by a digest of the sorted
    term list), so exact copies, however many, are compared once; the pairs
    among copies (similarity 1.0) and between copies of similar sets are then
    expanded, which is work proportional to the output itself.
    """
    folder = new_work_dir(doc_terms.sparkSession, "similar-sets")
    docs = doc_terms.filter("doc_id is not null").groupBy("doc_id").agg(F.array_sort(F.collect_set("term_id")).alias("terms"))
    name = F.unhex(F.sha2(F.to_json("terms"), 256))
    docs = _kept(docs.filter(F.size("terms") >= min_terms).withColumn("name", name), f"{folder}/documents")
    # One id per distinct term set: the smallest document holding it.
    names = docs.groupBy("name").agg(F.min("doc_id").alias("set_id"))
    members = _kept(docs.select("doc_id", "name").join(names, "name").select("set_id", "doc_id"), f"{folder}/members")
    sets = docs.select(F.col("doc_id").alias("set_id"), "terms").join(members.filter("set_id = doc_id").select("set_id"), "set_id", "left_semi")
    pairs = _similar_distinct_sets(_kept(sets, f"{folder}/sets"), threshold, folder)

    ma = members.select(F.col("set_id").alias("set_a"), F.col("doc_id").alias("x"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col("doc_id").alias("y"))
    across = pairs.join(ma, "set_a").join(mb, "set_b").select(
        F.least("x", "y").alias("doc_a"), F.greatest("x", "y").alias("doc_b"), "similarity"
    )
    copies = (
        members.select("set_id", F.col("doc_id").alias("doc_a"))
        .join(members.select("set_id", F.col("doc_id").alias("doc_b")), "set_id")
        .filter(F.col("doc_a") < F.col("doc_b"))
        .select("doc_a", "doc_b", F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(copies)
