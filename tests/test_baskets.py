import random
from collections import Counter
from itertools import combinations

import pytest

from salesmill.operators.baskets import BLOCK_SIZE, products_bought_together
from tests.comparison import to_sorted_tuples
from tests.samples import make_sale, make_small_star


def make_basket_sales(spark, baskets):
    line_items = [
        (customer, product)
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    rows = [
        make_sale(sale_id, customer_id=customer, product_id=product)
        for sale_id, (customer, product) in enumerate(line_items)
    ]
    return make_small_star(spark, sale_facts=rows).sales


@pytest.mark.parametrize("block_size", [BLOCK_SIZE, 7])
def test_pair_counts_and_lift_match_brute_force(spark, configure, block_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 16})
    rng = random.Random(11)
    baskets = [
        rng.choices(range(-5, 120, 3), k=rng.choice([1, 2, 3, 9, 60]))
        for _ in range(90)
    ] + [range(-50, 400)]
    product_counts = Counter(product for basket in baskets for product in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    assert to_sorted_tuples(
        products_bought_together(make_basket_sales(spark, baskets), 10, block_size)
    ) == [
        (
            a,
            b,
            pair_count,
            product_counts[a],
            product_counts[b],
            pytest.approx(
                pair_count * len(baskets) / (product_counts[a] * product_counts[b])
            ),
        )
        for (a, b), pair_count in sorted(pair_counts.items())
        if pair_count >= 10
    ]


def test_counts_all_pairs_in_full_catalogue_baskets(spark):
    num_products = 1500
    pairs_df = products_bought_together(
        make_basket_sales(spark, [range(num_products)] * 3)
    )
    assert to_sorted_tuples(pairs_df.groupBy("baskets_both").count()) == [
        (3, num_products * (num_products - 1) // 2)
    ]
