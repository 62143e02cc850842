"""The command line lists the reports and runs one into an output folder."""

from __future__ import annotations

import os

from flightwx.__main__ import main
from flightwx.sources.tables import fresh_dir


def test_run_writes_the_report(spark, sf0001):
    out = fresh_dir(spark, "cli_out")
    assert main(["run", "delay_by_route", "--tables", sf0001, "--out", out, "--format", "json"]) == 0
    assert any(f.endswith(".json") for f in os.listdir(out))


def test_appending_a_report_keeps_what_is_there(spark, sf0001):
    target = fresh_dir(spark, "warehouse")
    for runs in (1, 2):
        assert main(["run", "delay_by_weather", "--tables", sf0001, "--append", target]) == 0
        rows = spark.read.parquet(target).groupBy("weather_main").count().collect()
        assert rows and all(r["count"] == runs for r in rows)
