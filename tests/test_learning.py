"""Models are fitted on rows that are worked out once. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from flakeline.plans import learning


@pytest.fixture
def counted(spark):
    """Wraps a table so that every row that is worked out counts, each time."""
    seen = spark.sparkContext.accumulator(0)

    def count(table):
        def pass_on(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch
        return table.mapInArrow(pass_on, table.schema)

    return count, seen


@pytest.mark.parametrize("kind", ["trees", "logistic"])
def test_a_classifier_works_its_training_rows_out_once(spark, counted, kind):
    count, seen = counted
    rows = [(i, i % 3 == 0, "late" if i % 3 == 0 else "early", "a" if i % 2 else None, float(i % 7)) for i in range(200)]
    table = spark.createDataFrame(rows, "order_id long, bad boolean, mode string, market string, price double")
    fitted = learning.train_classifier(count(table), "bad", ["mode", "market"], ["price"], max_iter=2, max_depth=2, kind=kind)
    assert seen.value == len(rows)
    assert fitted.holdout_auc == 1.0
    scored = learning.probability(fitted.model, table, "p").select("bad", "p").collect()
    assert min(r.p for r in scored if r.bad) > max(r.p for r in scored if not r.bad)


def test_customer_clusters_work_the_customers_out_once(spark, counted):
    count, seen = counted
    rows = [(i, float(i % 5), i % 5 + 1, 10.0 ** (i % 5)) for i in range(50)]
    rfm = spark.createDataFrame(rows, "customer_id long, recency_days double, orders long, monetary double")
    clusters, _ = learning.customer_segments(count(rfm), k=5)
    groups = {(r.orders, r.cluster) for r in clusters.collect()}
    assert seen.value == len(rows) and len(groups) == 5
