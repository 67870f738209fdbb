"""Runnable analyses: each function takes ``(spark, data_dir)``, reads the
tables it needs from ``data_dir`` and returns the result DataFrame.  Jobs that
write files keep them in a fresh folder under the session's checkpoint root.
"""
