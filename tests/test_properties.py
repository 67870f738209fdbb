"""Property tests on generated corpora: Spark results equal a direct computation."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from driftwood.operators import corpus

ids = st.sampled_from(["1", "2", "3", "007", "7", "d9"])
terms = st.sampled_from(["10", "20", "30", "010", "x"])
cats = st.sampled_from(["C1", "C2", "c1", "A0"])


def expected_jaccard(term_rows, cat_rows, stem_rows):
    n_term = Counter(t for _, t in term_rows)
    n_cat = Counter(c for c, _ in cat_rows)
    both = Counter()
    for d, t in term_rows:
        for c, d2 in cat_rows:
            if d == d2:
                both[(t, c)] += 1
    out = Counter()
    for (t, c), nb in both.items():
        den = n_term[t] + n_cat[c] - nb
        j = 0.0 if den == 0 else nb / den
        for t2, s in stem_rows:
            if t2 == t:
                out[(c, s, j)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(ids, terms), min_size=1, max_size=25),
    st.lists(st.tuples(cats, ids), min_size=1, max_size=15),
    st.lists(st.tuples(terms, st.sampled_from(["oil", "bank", "Straße"])), min_size=1, max_size=8),
)
def test_jaccard_matches_direct_count(spark, term_rows, cat_rows, stem_rows):
    t = spark.createDataFrame(term_rows, "doc_id string, term_id string").repartition(3)
    c = spark.createDataFrame(cat_rows, "category string, doc_id string")
    s = spark.createDataFrame(stem_rows, "term_id string, stem string")
    got = Counter(tuple(r) for r in corpus.term_category_jaccard(t, c, s).collect())
    assert got == expected_jaccard(term_rows, cat_rows, stem_rows)
    for r in corpus.term_category_jaccard_distinct(t, c, s).collect():
        assert 0 < r.jaccard <= 1
    cooc = {(r.term_id, r.category): r.n_both for r in corpus.term_category_cooccurrence(t.distinct(), c.distinct()).collect()}
    n_t = dict(corpus.term_doc_counts(t.distinct()).collect())
    n_c = dict(corpus.category_doc_counts(c.distinct()).collect())
    for (term, cat), nb in cooc.items():
        assert nb <= min(n_t[term], n_c[cat])
