"""Small hand-made inputs with values worked out by hand from the formulas."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from shelfwise.params import Params
from shelfwise.schemas import INVENTORY, PRODUCTS, PURCHASES, SALES, VIEWS
from shelfwise.sources.flat import Inputs, normalize_table, period_inputs

AS_OF = datetime(2024, 4, 1)
DAY = datetime(2024, 3, 26)


def golden_raw(spark) -> Inputs:
    sales = [
        ("A", datetime(2024, 1, 1), D(999), 99, D(0), D(0), D(0)),
        ("A", datetime(2024, 1, 2), D(600), 60, D(20), D(10), D(0)),
        ("A", datetime(2024, 4, 1), D(300), 30, D(10), D(10), D(20)),
        ("B", datetime(2024, 2, 10), D(500), 10, D(15), D(5), D(0)),
        ("C", datetime(2024, 3, 10), D(500), 45, D(15), D(5), D(0)),
        ("D", datetime(2024, 3, 25), D(50), 2, D(2), D(60), D(0)),
    ]
    inventory = [("A", 30, D(4), None), ("B", 30, D(60), None), ("C", 0, D(5), None), ("D", 10, D(10), None), ("E", 20, D(7), None)]
    launches = {"A": datetime(2023, 1, 1), "B": datetime(2024, 1, 5), "C": datetime(2024, 3, 1), "D": datetime(2024, 3, 20), "E": datetime(2024, 3, 30)}
    products = [(s, f"Product {s}", "Dept", launches[s], D(10)) for s in "ABCDE"]
    buyers = {"A": ["c1", "c2"], "B": ["c1", "c2", "c2"], "C": ["c3", "c4"], "D": ["c4"]}
    purchases = [(c, s, DAY) for s, cs in buyers.items() for c in cs]
    sessions = {"A": ["s1", "s2", "s3"], "B": ["s4", "s5", "s6"], "C": ["s1", "s2", "s2"], "D": ["s4"]}
    views = [(s, DAY, 1, 1, 1, sid) for s, ss in sessions.items() for sid in ss]
    return Inputs(
        sales=normalize_table(spark.createDataFrame(sales, SALES), "sales"),
        inventory=normalize_table(spark.createDataFrame(inventory, INVENTORY), "inventory"),
        products=normalize_table(spark.createDataFrame(products, PRODUCTS), "products"),
        purchases=normalize_table(spark.createDataFrame(purchases, PURCHASES), "purchases"),
        views=normalize_table(spark.createDataFrame(views, VIEWS), "views"),
    )


def golden(spark, **overrides) -> tuple[Inputs, Params]:
    params = Params(as_of=AS_OF, **overrides)
    return period_inputs(golden_raw(spark), params), params
