"""Pairs of products, unknown fields and silent stores on small made-up rows, against plain re-computations."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from orderflow.operators.baskets import customer_baskets, product_pairs


@pytest.mark.parametrize("block", [500, 3])
def test_pairs_of_products_also_of_a_customer_who_bought_everything(spark, block):
    rng = random.Random(2)
    rows = [(f"C{rng.randrange(12)}", f"P{rng.randrange(20)}", "CONFIRMED") for _ in range(120)] + [("all", f"P{i}", "CONFIRMED") for i in range(25)]
    rows += [(None, "P1", "CONFIRMED"), ("C1", "P99", "PLACED"), ("one", "P1", "CONFIRMED"), ("one", "P1", "CONFIRMED")]
    baskets = defaultdict(set)
    for customer, product, status in rows:
        if customer and status == "CONFIRMED":
            baskets[customer].add(product)
    each = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    got = product_pairs(customer_baskets(spark.createDataFrame(rows, "customer_id string, product_id string, order_status string")), block).collect()
    assert {(r.product_a, r.product_b): (r.customers_both, r.customers_a, r.customers_b) for r in got} == {(a, b): (n, each[a], each[b]) for (a, b), n in both.items()}
    assert all(r.lift == pytest.approx(r.customers_both * len(baskets) / (r.customers_a * r.customers_b)) for r in got) and len(got) == len(both)
