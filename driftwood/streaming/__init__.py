"""Structured Streaming versions of the analyses.

Sources are file streams (new Parquet files in a folder).  Every query keeps
its progress in a checkpoint folder, so a restart resumes where it stopped.
Sinks are crash-safe without a transactional table format:

* append sinks use Spark's file sink, which commits files through its own log;
* per-batch sinks write micro-batch ``N`` into ``<sink>/batch_id=N`` with
  overwrite, so a replayed batch replaces exactly its own output;
* results that are sums over batches are read back by adding the per-batch
  partial counts (a long-running deployment would periodically fold old
  partials into one); results held in streaming state are read back from
  the newest complete batch folder.
"""
