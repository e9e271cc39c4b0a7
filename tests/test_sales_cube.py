"""Sales at all levels of places and products. All rows are made up for the tests."""

from __future__ import annotations

from flakeline.plans.reports import CUBE_COLUMNS, sales_cube

ROWS = [  # order, place, department, category, total, profit, position
    (1, "Lyon", 1, 10, 5.0, 1.0, 0), (1, "Lyon", 1, 11, 6.0, None, 1), (1, "Paris", 2, 10, 7.0, 1.0, 2), (1, "Lyon", 1, 10, 8.0, 1.0, 3),
    (2, "Paris", None, None, 9.0, 1.0, 4), (2, "Paris", None, 10, 1.0, 1.0, 5), (3, None, 1, 10, 2.0, 1.0, 6)]


def cube_of(spark, rows):
    schema = ", ".join(f"{c} {t}" for c, t in zip(CUBE_COLUMNS, ["long"] + ["string"] * 5 + ["long"] * 2 + ["double"] * 2 + ["long"]))
    return sales_cube(spark.createDataFrame([(o, "M", "R", "C", "S", city, *rest) for o, city, *rest in rows], schema))


def test_orders_count_once_at_every_level(spark):
    found = {(r.place_level, r.product_level, r.order_city, r.department_id, r.category_id): (r.orders, r["items"], r.total)
             for r in cube_of(spark, ROWS).collect()}
    assert found[0, 0, None, None, None] == (3, 7, 38.0)
    assert found[0, 1, None, 1, None] == (2, 4, 21.0) and found[0, 1, None, None, None] == (1, 2, 10.0)
    assert found[5, 0, "Lyon", None, None] == (1, 4, 26.0) and found[5, 0, None, None, None] == (1, 1, 2.0)
    assert found[5, 2, "Lyon", 1, 10] == (1, 2, 13.0) and found[5, 2, "Paris", None, None] == (1, 1, 9.0)


def test_levels_are_made_from_sums_and_not_from_every_item(spark):
    nodes = [line.strip(" :+-") for line in cube_of(spark, ROWS)._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    below = nodes[next(i for i, node in enumerate(nodes) if node.startswith("Expand")) + 1:]
    assert next(node for node in below if not node.startswith("Project")).startswith("Aggregate")
