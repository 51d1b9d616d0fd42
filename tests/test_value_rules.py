"""Rules on single values that are easy to get wrong: cutover time, doubtful rates, digits."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from paylens.functions import base_units_to_decimal
from paylens.operators import fx, graph
from paylens.sources.tables import read_source

DAY = dt.date(2020, 5, 1)


def _rates(spark):
    rows = [(DAY, "GBP", "BTC", 2.0, 1.0), (DAY, "GBP", "BTC", 3.0, 1.0)]
    return spark.createDataFrame(rows, "dateday date, basecurrency string, targetcurrency string, rate double, rawinverseamount double")


@pytest.mark.parametrize("convert", [lambda d, r: fx.convert_daily(d, r, {"gbp": "amount"}, "currency", "createdat"),
                                     lambda d, r: fx.convert_asof(d, r, "amount", "currency", "createdat")])
def test_two_usable_rates_fail_even_without_amount(spark, convert):
    entry = spark.createDataFrame([(None, "BTC", dt.datetime(2020, 5, 1))], "amount double, currency string, createdat timestamp_ntz")
    with pytest.raises(Exception, match="two usable rates"):
        convert(entry, _rates(spark)).collect()


def test_amount_with_line_break_is_not_digits(spark):
    df = spark.createDataFrame([("123\n", 2), ("123", 2)], "a string, d int")
    assert [str(r[0])[:4] for r in df.select(base_units_to_decimal(F.col("a"), F.col("d"))).collect()] == ["None", "1.23"]


def test_cutover_does_not_move_with_the_machine_zone():
    code = """
from paylens.session import build_session
from paylens.operators.ledger import cutover_condition
s = build_session("local[1]", 1)
rows = s.sql("SELECT 'NETWORK_FEE' transactiontype, t createdat FROM VALUES (timestamp_ntz'2020-01-01 02:00'), (timestamp_ntz'2019-12-31 22:00') v(t)")
print("KEPT", [str(r.createdat) for r in rows.filter(cutover_condition()).collect()])
"""
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": os.pathsep.join(sys.path)},
                         capture_output=True, text=True, timeout=120)
    assert "KEPT ['2020-01-01 02:00:00']" in out.stdout, out.stderr[-500:]


def test_malformed_export_fails(spark, tmp_path):
    (tmp_path / "fx.csv").write_text("2020-05-01,GBP,BTC,abc,1.0\n")
    with pytest.raises(Exception):
        read_source(spark, "fx_rates", str(tmp_path / "fx.csv"), "csv").collect()


def test_unfinished_components_and_ranks_raise(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    nodes = edges.select(F.col("a").alias("node"))
    with pytest.raises(RuntimeError, match="still change"):
        graph.connected_components(nodes, edges, max_rounds=1)
    docs = spark.createDataFrame([("d1", "a"), ("d2", "b")], "doc string, node string")
    into = spark.createDataFrame([("d1", "b"), ("d2", "c")], "doc string, node string")
    with pytest.raises(RuntimeError, match="still change"):
        graph.pagerank(docs, into, max_iter=2, rounds_per_store=1)


@pytest.mark.parametrize("job, columns", [("txhash_collisions", 6), ("payment_status_funnel", 6), ("late_ledger_arrivals", 4)])
def test_scans_read_only_what_is_used(spark, data_dir, job, columns):
    from paylens import jobs
    plan = getattr(jobs, job)(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for read in [line.split("ReadSchema: struct<")[1] for line in plan.splitlines() if "ReadSchema: struct<" in line]:
        assert read.count(",") < columns, read
