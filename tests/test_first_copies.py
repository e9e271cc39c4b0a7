"""Finding the first copy of every item in a wide export. All rows are made up for the tests."""

from __future__ import annotations

from flakeline.operators.dedupe import keep_first
from flakeline.plans.clean import drop_null_keys, first_copies

from .builders import export_rows


def test_first_copies_stay_and_their_rows_are_not_shuffled(spark):
    export = export_rows(spark, [{"order_item_id": i % 7, "order_id": None if i == 2 else 1} for i in range(12)] + [{"order_item_id": 99}])
    found = first_copies(export)
    expected = keep_first(drop_null_keys(export), ["order_item_id"])
    assert sorted(r["_seq"] for r in found.collect()) == sorted(r["_seq"] for r in expected.collect()) == [0, 1, 3, 4, 5, 6, 9, 12]
    assert sorted(map(str, found.select(export.columns).collect())) == sorted(map(str, expected.collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
