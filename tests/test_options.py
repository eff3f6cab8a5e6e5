"""Options of jobs, from Python and from the command line, and derived tables shared by applications."""

from __future__ import annotations

import os
import subprocess
import sys

from retailscope.__main__ import jobs, parse_options
from retailscope.plans import marketplace_jobs, sales_jobs

SHOW_BUILD = """
import sys
from pyspark.sql import SparkSession
from retailscope.plans import sales_jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
print(sales_jobs.region_repair(spark, sys.argv[1]).inputFiles())
"""


def test_command_line_options():
    given = ["--category=Pet Shop", "--year=2019", "--order_ids=7,o2"]
    assert parse_options(given) == {"category": "Pet Shop", "year": 2019, "order_ids": ["7", "o2"]}
    assert {"monthly_growth", "order_lookup", "price_position"} <= jobs().keys()


def test_reports_take_options(spark, small_dir):
    fact = sales_jobs.sales_fact_table(spark, small_dir)
    assert sales_jobs.repeat_customers(spark, small_dir).collect() == sales_jobs.repeat_customers(spark, small_dir, year=2018).collect()
    category = fact.where("year = 2019 AND category IS NOT NULL").first().category
    months = sales_jobs.monthly_growth(spark, small_dir, category=category, year=2019).collect()
    assert months and all(r.year_month.year == 2019 for r in months)
    assert marketplace_jobs.price_position(spark, small_dir, focal="nobody").collect() == []


def test_order_lookup_takes_a_list(spark, small_dir):
    wanted = [r.order_id for r in sales_jobs.sales_fact_table(spark, small_dir).select("order_id").distinct().limit(2).collect()]
    assert {r.order_id for r in sales_jobs.order_lookup(spark, small_dir, order_ids=wanted).collect()} == set(wanted)


def test_a_second_application_reads_the_table_of_the_first(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    runs = [
        subprocess.run([sys.executable, "-c", SHOW_BUILD, small_dir, str(tmp_path)], cwd=root, capture_output=True, text=True, check=True).stdout
        for _ in range(2)
    ]
    assert "part-" in runs[0] and runs[0] == runs[1]
