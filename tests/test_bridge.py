"""The revenue bridge on hand-computed cases."""

import datetime as dt
from decimal import Decimal as D

from retailflow.operators.bridge import revenue_bridge


def test_effects_add_up_and_halves_round_away_from_zero(spark):
    sales = [("A", 2024, 3, "10.00"), ("A", 2025, 4, "15.00"),   # volume 3.33, price 1.67
             ("B", 2025, 1, "7.00"),                             # new product: range 7.00
             ("C", 2024, 2, "0.01"), ("C", 2025, 3, "0.05"),     # volume 0.005, rounded to 0.01; price 0.03
             ("D", 2024, -1, "-5.00"), ("D", 2025, 2, "10.00"),  # only returns before: range 15.00
             ("E", 2024, 2, "0.01"), ("E", 2025, 1, "0.01"),     # volume -0.005, rounded to -0.01; price 0.01
             ("A", 2023, 9, "90.00"), (None, 2025, 1, "1.00"), ("A", 2025, None, "1.00"), ("A", 2025, 1, None)]
    facts = spark.createDataFrame(
        [("s", name, dt.date(year, 5, 1), n, amount and D(amount)) for name, year, n, amount in sales],
        "store_name string, product_name string, sale_date date, quantity int, amount_eur decimal(18,2)")
    assert [tuple(r) for r in revenue_bridge(facts).collect()] == [
        ("s", D("5.02"), D("32.06"), D("3.33"), D("1.71"), D("22.00"))]
