import datetime
from statistics import NormalDist

import pytest

from shopscope.operators import campaigns as M
from shopscope.plans import reports
from tests.oracle import assert_same

DAY = datetime.date(2023, 5, 1)


def contacts(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "contact_no long, campaign string, customer_id string, variant string, sent_date date")


def orders(spark, rows):
    return spark.createDataFrame([(c, datetime.datetime.combine(DAY, datetime.time()) + datetime.timedelta(**t), a) for c, t, a in rows],
                                 "customer_id string, order_date timestamp_ntz, total_amount double")


def test_results_count_orders_in_the_window(spark):
    """A late evening order before the day counts as earlier; the thirtieth day counts, the thirty-first doesn't."""
    sent = contacts(spark, [("May", "a", " Early Access", DAY + datetime.timedelta(3)), ("May", "a", "early access", DAY), ("May", "b", "control", DAY),
                            ("May", "b", "early access", DAY), ("May", "c", None, DAY), ("May", "d", "control", DAY)])
    bought = orders(spark, [("a", {"minutes": -1}, 5.0), ("a", {}, 10.25), ("a", {"days": 29, "hours": 23}, 1.5), ("a", {"days": 30}, 100.0), ("b", {}, 1.0)])
    found = {r["customer_id"]: r for r in M.contact_results(sent, bought).collect()}
    assert set(found) == {"a", "d"}
    assert (found["a"]["variant"], found["a"]["sent_date"], found["a"]["earlier_orders"], found["a"]["purchases"], found["a"]["spent_cents"]) == ("early access", DAY, 1, 2, 1175)
    assert (found["d"]["earlier_orders"], found["d"]["purchases"], found["d"]["spent_cents"]) == (0, 0, 0)


def results(spark, groups):
    """``groups``: (campaign, variant, earlier orders, customers, buyers)."""
    rows = [(c, f"{c}{v}{e}{i}", v, e, int(i < b), 100 * int(i < b)) for c, v, e, n, b in groups for i in range(n)]
    return spark.createDataFrame(rows, "campaign string, customer_id string, variant string, earlier_orders long, purchases long, spent_cents long")


def test_difference_from_the_control_group(spark):
    table = M.campaign_ab_test(results(spark, [("a", "control", 0, 100, 10), ("a", "x", 0, 50, 15), ("b", "x", 0, 4, 1), ("c", "control", 0, 3, 0), ("c", "x", 0, 3, 0)]))
    found = {(r["campaign"], r["variant"]): r for r in table.collect()}
    x = found["a", "x"]
    assert (x["customers"], x["buyers"], x["buyer_share"], x["revenue_per_customer"]) == (50, 15, 0.3, 0.3)
    assert x["share_diff"] == pytest.approx(0.2)
    assert x["diff_high"] - x["diff_low"] == pytest.approx(2 * 1.96 * (0.3 * 0.7 / 50 + 0.1 * 0.9 / 100) ** 0.5)
    z = 0.2 / (25 / 150 * (1 - 25 / 150) * (1 / 50 + 1 / 100)) ** 0.5
    assert x["p_value"] == pytest.approx(2 * (1 - NormalDist().cdf(z)), rel=1e-6)
    for key in (("a", "control"), ("b", "x")):
        assert [found[key][c] for c in ("share_diff", "diff_low", "diff_high", "p_value")] == [None] * 4
    assert (found["c", "x"]["share_diff"], found["c", "x"]["p_value"]) == (0.0, None)


def test_best_action_of_each_segment(spark):
    """x helps new customers more than y; nothing helps occasional ones; campaign b has no control group."""
    table = results(spark, [("a", "control", 0, 10, 1), ("a", "x", 1, 10, 4), ("a", "y", 0, 10, 2), ("b", "y", 0, 10, 10), ("a", "control", 2, 4, 2), ("a", "x", 2, 4, 1)])
    bought = orders(spark, [("new", {}, 1.0)] + [("twice", {"days": i}, 1.0) for i in range(2)])
    found = {r["customer_id"]: tuple(r)[1:] for r in M.next_best_action(table, bought).collect()}
    assert found == {"new": ("One-time", "x", 0.3, 10), "twice": ("Occasional", "control", 0.0, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_match_statements(spark, data_root, folder, monkeypatch):
    data_dir = f"{data_root}/{folder}"
    assert_same(reports.next_best_action(spark, data_dir), data_dir, M.NEXT_BEST_ACTION_SQL)
    monkeypatch.setattr(M, "two_sided_p", lambda z: z)
    assert_same(reports.campaign_ab_test(spark, data_dir).withColumnRenamed("p_value", "z"), data_dir, M.CAMPAIGN_Z_VALUES_SQL)
