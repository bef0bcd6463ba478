"""The shop's jobs: reports, search, integrity, loading, maintenance, layout
and approximate summaries.  Each ``run_<job>(spark, root, ...)`` reads the
tables under ``root`` and returns the job's result as a DataFrame."""
