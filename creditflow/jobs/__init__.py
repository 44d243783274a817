"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named ``transactions``,
``score_requests``, ``csv_drops``, ``risk_centroids`` and ``score_weights``.
Jobs that produce a table write it under the session's shared workspace
(``spark.checkpoint.dir``) and return the written table.
"""

# Snapshot date of the transaction tables: the day after their period ends.
SNAPSHOT = "2025-07-01 00:00:00"
