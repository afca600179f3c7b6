"""Compare itemsets, sequences, co-purchased products and account linkage with brute force on skewed random data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations, product

import pytest

from cartsift import schemas
from cartsift.operators import companions, joins
from cartsift.operators.companions import top_companions
from cartsift.operators.itemsets import frequent_sets, minor_categories
from cartsift.operators.joins import salted_join
from cartsift.operators.linkage import link_accounts
from cartsift.operators.sequences import frequent_sequences
from cartsift.vocabulary import DEFAULT_LABELS
from tests.support import (
    APPAREL,
    ELECTRONICS,
    FOOD,
    assert_rows_equal,
    make_df,
    item,
    order,
    user,
)


def test_frequent_sets(spark, either_scale):
    rng = random.Random(1)
    names = ["", "a", "a ", "b", "c", "é", "茶", None]
    baskets = [rng.choices(names, k=rng.randrange(7)) for _ in range(140)] + [
        ["a", "b", "c", "茶"]
    ] * 60
    transactions = [sorted(set(basket) - {None}) for basket in baskets]
    counts = Counter(
        subset
        for items in transactions
        for size in range(1, 8)
        for subset in combinations(items, size)
    )
    orders = make_df(
        spark,
        [order(*(item(category=name) for name in basket)) for basket in baskets],
        schemas.ORDER_SCHEMA,
    )
    expected = [
        (list(subset), n, n / 200) for subset, n in counts.items() if n / 200 >= 0.035
    ]
    assert any(n == 7 for _, n, _ in expected)
    assert_rows_equal(frequent_sets(orders, minor_categories(), 0.035), expected)


def test_frequent_sequences(spark):
    rng = random.Random(2)
    names = {
        ELECTRONICS: "Electronics",
        APPAREL: "Apparel",
        FOOD: "Food",
        None: "Other",
    }
    accounts = [None, *[0] * 20, *range(1, 40)]
    purchases = [
        (rng.choice(accounts), rng.randrange(8), rng.choices(list(names), k=2))
        for _ in range(180)
    ]
    histories = defaultdict(lambda: defaultdict(set))
    for account, day, codes in purchases:
        if account is not None and day > 0:
            histories[account][day].update(names[code] for code in codes)
    counts = Counter()
    for history in histories.values():
        day_sequences = (
            days
            for length in (2, 3, 4)
            for days in combinations(sorted(history), length)
        )
        counts.update(
            {
                pattern
                for days in day_sequences
                for pattern in product(*(history[day] for day in days))
            }
        )

    rows = [
        order(*map(item, codes), order_no=account, purchase_date=f"2024-1-{day}")
        for account, day, codes in purchases
    ]
    orders = make_df(spark, rows, schemas.STORED_ORDER_SCHEMA).withColumnRenamed(
        "order_no", "id"
    )
    supports = {
        pattern: n / len(histories)
        for pattern, n in counts.items()
        if n / len(histories) >= 0.1
    }
    expected = [
        (">".join(pattern), len(pattern), counts[pattern], support)
        for pattern, support in supports.items()
    ]
    assert_rows_equal(
        frequent_sequences(orders, DEFAULT_LABELS, min_support=0.1), expected
    )


@pytest.mark.parametrize("narrow_products", [0, 4, 1_000])
def test_top_companions_are_independent_of_large_order_threshold(
    spark, either_scale, narrow_products, monkeypatch
):
    monkeypatch.setattr(companions, "ITEMS_PER_TILE", 500)
    rng = random.Random(3)
    baskets = [
        [0, None, *(int(rng.expovariate(0.1)) for _ in range(rng.randrange(6)))]
        for _ in range(300)
    ]
    baskets += (
        [rng.sample(range(400), size) for size in (30, 60, 290, 300)]
        + [list(range(380, 410))] * 3
        + [[]]
    )
    transactions = [set(basket) - {None} for basket in baskets]
    order_counts = Counter(
        product_id for basket in transactions for product_id in basket
    )
    co_purchases = defaultdict(list)
    for (first, second), n in Counter(
        pair for basket in transactions for pair in permutations(basket, 2)
    ).items():
        if n >= 2:
            co_purchases[first].append((second, n, n / order_counts[first]))
    expected = [
        (
            first,
            second,
            rank,
            n,
            confidence,
            confidence * len(transactions) / order_counts[second],
        )
        for first, candidates in co_purchases.items()
        for rank, (second, n, confidence) in enumerate(
            sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[:5], 1
        )
    ]
    orders = make_df(
        spark,
        [order(*(item(id=i) for i in basket)) for basket in baskets],
        schemas.ORDER_SCHEMA,
    )
    assert_rows_equal(top_companions(orders, narrow_products=narrow_products), expected)


def test_top_companions_avoid_pair_explosion_on_large_orders(spark):
    size = 40_000
    orders = make_df(
        spark,
        [order(*(item(id=i) for i in range(size + extra))) for extra in (0, 9)],
        schemas.ORDER_SCHEMA,
    )
    counts = top_companions(orders).groupBy("companion_id", "n").count()
    assert_rows_equal(counts, [(i, 2, size - 1) for i in range(5)] + [(5, 2, 5)])


def test_link_accounts_handles_long_chains_and_skewed_phone_numbers(
    spark, either_scale
):
    # The phone numbers are synthetic.
    chain = random.Random(4).sample(range(-50, 1_000), 70)
    rows = [
        user(id=account, phone_number=template.format(edge_id))
        for edge_id, pair in enumerate(pairwise(chain))
        for account, template in zip(pair, ("555-1{:03}", "(555) 1{:03}"))
    ]
    rows += [
        user(id=account, phone_number="555-0199") for account in range(2_000, 2_300)
    ]
    unlinked = dict(
        enumerate(
            [
                "000-0000",
                "000-0000",
                "123456",
                "123456",
                None,
                None,
                "555-0150",
                "555-0151",
            ],
            3_000,
        )
    )
    rows += [
        user(id=account, phone_number=number) for account, number in unlinked.items()
    ]
    rows += [user(id=None, phone_number=number) for number in ("555-0150", "555-0151")]

    groups = [chain, range(2_000, 2_300), *([account] for account in unlinked)]
    expected = [
        (account, min(group), len(group)) for group in groups for account in group
    ]
    assert_rows_equal(link_accounts(make_df(spark, rows * 2)), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    skewed_df = make_df(
        spark,
        [(key, n // 2) for n, key in enumerate([1] * 500 + [2, 2, 3, None])],
        "key long, n long",
    )
    lookup = make_df(
        spark,
        [(1, "a"), (2, "b"), (2, "c"), (4, "d"), (None, "e")],
        "key long, name string",
    )
    assert_rows_equal(
        salted_join(skewed_df, lookup, ["key"], "n", how),
        skewed_df.join(lookup, "key", how),
    )


def test_bloom_filter_has_no_false_negatives_despite_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_BITS", 131)
    keys = [None, -(2**63), *range(-200, 200)]
    lookup_keys = {-(2**63), -1, 0, 63, 64, 130}
    tables = (
        make_df(spark, [(key,) for key in side], "key long")
        for side in (keys, lookup_keys)
    )
    candidates, unmatched = (
        [row.key for row in df.collect()]
        for df in joins.split_by_candidate_keys(*tables, "key")
    )
    assert lookup_keys < set(candidates) and len(candidates) < 25
    assert Counter(candidates + unmatched) == Counter(keys)
