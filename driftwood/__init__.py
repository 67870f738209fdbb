"""driftwood: batch and streaming analytics on Spark for two kinds of data.

* A labelled news corpus given as raw text lines (category assignments, sparse
  term vectors, a stem dictionary): document frequencies, term/category
  co-occurrence, Jaccard association scores, data audits and derived models.
* A decoded AIS vessel position log: station coverage, most-tracked vessels,
  dual-station speed averages, heading deviation, status frequencies, typed
  clean loads and track analytics.

Every operator is a plain ``DataFrame -> DataFrame`` function made of Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the scan
and plans partial aggregation; Python runs inside tasks only where a built-in
cannot express the step (Arrow-batched, never per row).
"""

__version__ = "0.1.0"
