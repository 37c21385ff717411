"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import duckdb
import pytest

from compare import duckdb_rows
from groundwatch.operators import reference_sql
from groundwatch.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_monthly_active_points_within_five_percent(spark, scale):
    import os

    from conftest import data_root

    tables = os.path.join(data_root(), scale)
    got = {r["month"]: r["active_points"] for r in jobs.monthly_active_points(spark, tables).collect()}
    _, rows = duckdb_rows(tables, reference_sql("exact_monthly_active_points"))
    want = dict(rows)
    assert got.keys() == want.keys()
    for month, exact in want.items():
        if exact < 100:
            assert got[month] == exact
        else:
            assert abs(got[month] - exact) <= 0.05 * exact


def test_quantiles_rank_within_one_percent(spark, tables_medium):
    got = jobs.settlement_quantiles(spark, tables_medium).collect()
    con = duckdb.connect()
    values = sorted(
        v
        for (v,) in con.execute(
            f"SELECT cumulative_settlement FROM read_parquet('{tables_medium}/settlement_history.parquet') "
            "WHERE cumulative_settlement IS NOT NULL AND NOT isnan(cumulative_settlement)"
        ).fetchall()
    )
    n = len(values)
    previous = None
    for row in got:
        q, value = row["q"], row["value"]
        assert value in values
        lo = sum(1 for v in values if v < value)
        hi = sum(1 for v in values if v <= value)
        # Some rank of this value lies within 1% of n of q*n.
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
        if previous is not None:
            assert value >= previous
        previous = value
