"""The command-line runner lists jobs and writes a job's result."""

import os

from ordercraft.__main__ import main
from ordercraft.catalog import job_names

from .compare import rows_of, sf_dir


def test_list_and_run_one_job(spark, scratch, capsys):
    main([])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "daily_sales_kpi" in listed and "stream_daily_kpi" in listed
    out = os.path.join(scratch, "year_revenue")
    main(["year_revenue", sf_dir("sf0.001"), "--output", out, "--shuffle-partitions", "4"])
    from ordercraft.plans import reports
    assert rows_of(spark.read.parquet(out)) == rows_of(reports.run_year_revenue(spark, sf_dir("sf0.001")))
