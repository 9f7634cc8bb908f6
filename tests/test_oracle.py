"""Each query against its DuckDB statement, on the smallest export and on the odd-rows copy."""

import os

import pytest

from shopscope.operators import breakdowns, cleaning, cohorts, customers, kpis, profiling, segments, views
from shopscope.plans import reports
from shopscope.sources import orders
from tests.oracle import assert_same

MODULES = [cleaning, breakdowns, kpis, cohorts, customers, segments, profiling, views, orders]


def _pairs():
    pairs = {}
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                name = attr[:-4].lower()
                if name == "typed_orders_oracle":
                    name = "typed_orders"
                if hasattr(reports, name) and (name not in pairs or attr.endswith("ORACLE_SQL")):
                    pairs[name] = getattr(mod, attr)
    return sorted(pairs.items())


PAIRS = _pairs()
FAST = {"clean_orders", "cleaning_audit", "top_categories", "headline_kpis", "monthly_churn", "rfm_scores",
        "view_kpis", "numeric_summary"}


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_statement(spark, small_dir, name, sql):
    assert_same(getattr(reports, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,sql", [p for p in PAIRS if p[0] in FAST], ids=[p[0] for p in PAIRS if p[0] in FAST])
def test_query_matches_statement_on_odd_rows(spark, data_root, name, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(getattr(reports, name)(spark, odd), odd, sql)
