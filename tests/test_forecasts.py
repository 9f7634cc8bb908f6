import datetime
import random

import pytest
from pyspark.sql import functions as F

from shopscope.operators import forecasts as N
from shopscope.plans import reports

ORDERS = "customer_id string, product_id string, order_date timestamp_ntz, quantity int"


def month(index, day=3):
    return datetime.datetime(2020 + index // 12, index % 12 + 1, day)


def labels(*indices):
    return [f"{month(i):%Y-%m}" for i in indices]


def test_forecast_follows_share_and_season(spark):
    """Two and a half years in which product a sells twice as much as b, and both sell three times as much in June."""
    rows = [("c", p, month(i), n * (3 if i % 12 == 5 else 1)) for i in range(30) for p, n in (("a", 20), ("b", 10))]
    rows += [("c", "new", month(29), 5), ("c", None, month(3), 99), ("c", "a", None, 99)]
    found = {(r["product_id"], r["month"]): r for r in N.demand_forecast(spark.createDataFrame(rows, ORDERS)).collect()}
    assert set(found) == {(p, m) for p in "ab" for m in labels(*range(27, 33))}
    for p, n in (("a", 20), ("b", 10)):
        assert [found[p, m]["units"] for m in labels(*range(27, 33))] == [n, n, 3 * n, None, None, None]
        assert [found[p, m]["forecast_units"] for m in labels(27, 28, 29)] == pytest.approx([n, n, 3 * n])
        assert [found[p, m]["forecast_units"] for m in labels(30, 31, 32)] == pytest.approx([n, n, n], rel=0.05)


def test_forecast_of_past_months_ignores_them(spark):
    rows = [("c", p, month(i), 4) for i in range(20) for p in "ab"]
    changed = rows[:-6] + [("c", "a", month(i), 500) for i in range(17, 20)]

    def past(orders):
        found = N.demand_forecast(spark.createDataFrame(orders, ORDERS)).where(F.col("month").isin(labels(17, 18, 19)))
        return sorted((r["product_id"], r["month"], round(r["forecast_units"], 9)) for r in found.collect())

    assert past(rows) == past(changed)
    assert N.demand_forecast(spark.createDataFrame([], ORDERS)).count() == 0


def made_up_customers(months):
    """Loyal customers buy nearly every month, others once in a while."""
    rng = random.Random(4)
    return [(f"{kind}{c}", "p", month(i), 1) for kind, often in (("loyal", 0.9), ("rare", 0.1)) for c in range(60) for i in range(months) if rng.random() < often]


def test_loyal_customers_are_less_likely_to_leave(spark):
    rows = made_up_customers(14)
    found = N.churn_prediction(spark.createDataFrame(rows, ORDERS)).collect()
    active = {(f"{t:%Y-%m}", c) for c, _, t, _ in rows}
    before, last = labels(12, 13)
    assert {(r["month"], r["customer_id"]) for r in found} == {(m, c) for m, c in active if m in (before, last)}
    assert all(r["churned"] == ((last, r["customer_id"]) not in active if r["month"] == before else None) for r in found)

    def mean(kind):
        chances = [r["churn_probability"] for r in found if r["customer_id"].startswith(kind)]
        return sum(chances) / len(chances)

    assert 0 < mean("loyal") < 0.25 < 0.5 < mean("rare") < 1


def test_chances_do_not_see_their_outcome(spark):
    """Without the last month's orders, the same chances come out for the month before it."""
    rows = made_up_customers(10)
    known = {r["customer_id"]: r["churn_probability"] for r in N.churn_prediction(spark.createDataFrame(rows, ORDERS)).where(F.col("month") == labels(8)[0]).collect()}
    other = [r if r[2] < month(9, 1) else ("someone else", *r[1:]) for r in rows]
    found = {r["customer_id"]: r["churn_probability"] for r in N.churn_prediction(spark.createDataFrame(other, ORDERS)).where(F.col("month") == labels(8)[0]).collect()}
    assert known == pytest.approx(found, abs=1e-6)
    assert N.churn_prediction(spark.createDataFrame([r for r in rows if r[2] < month(2, 1)], ORDERS)).count() == 0


def test_accuracy_on_a_whole_export(spark, data_root):
    """Chances order customers well and are right on average; the forecast beats last year's units."""
    data_dir = f"{data_root}/sf0.01"
    past = reports.churn_prediction(spark, data_dir).where("churned is not null").toPandas()
    ranks, left = past["churn_probability"].rank(), past["churned"].astype(bool)
    right = (ranks[left].sum() - left.sum() * (left.sum() + 1) / 2) / (left.sum() * (~left).sum())
    assert len(past) >= 500 and right > 0.75 and abs(past["churn_probability"].mean() - left.mean()) < 0.07
    sold = reports.completed_orders(spark, data_dir).groupBy("product_id", F.date_format(F.add_months("order_date", 12), "yyyy-MM").alias("month")).agg(F.sum("quantity").alias("a_year_ago"))
    compared = reports.demand_forecast(spark, data_dir).where("units is not null").join(sold, ["product_id", "month"], "left").fillna(0, ["a_year_ago"])
    errors = compared.agg(F.sum(F.pow(F.col("forecast_units") - F.col("units"), 2)), F.sum(F.pow(F.col("a_year_ago") - F.col("units"), 2))).first()
    assert errors[0] < 0.6 * errors[1]
