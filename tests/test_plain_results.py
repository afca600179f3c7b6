"""Compare queries with pure Python references on sample and edge-case data. Each reference is named after its query."""

import csv
import math
import re
import statistics
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations, groupby, pairwise, product

import pytest

from cartsift import schemas
from cartsift.functions.frames import run_concurrently
from cartsift.plans.mining import publish_leading_categories
from cartsift.queries.index import all_queries
from cartsift.sources.dataset import Dataset
from tests.plain_shop import (
    INVALID,
    ReferenceDataset,
    cells,
    group_by,
    sum_item_prices,
    parse_strict_json,
)
from tests.support import NAN, assert_rows_equal, read_output_lines

EXPECTED = {}
EMPTY_CELL_METRICS = (0, 0.0, 0.0, False)


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def distinct(users):
    return list({user.row: user for user in users}.values())


def extract_orders(users):
    return [user.order for user in users if user.order]


def extract_clean_orders(users):
    return extract_orders(user for user in distinct(users) if user.clean)


def explode_items(orders):
    return [
        (order, pos, item) for order in orders for pos, item in enumerate(order.items)
    ]


def is_high_value(item):
    return (item.price or 0) > 5000


@expected
def profile_users(shop):
    for name in set(schemas.USER_SCHEMA.names) - {"newsletter"}:
        values = [
            value for user in shop.users if (value := getattr(user, name)) is not None
        ]
        if isinstance(values[0], str):
            yield name, len(values), None, None, None, None, min(values), max(values)
        elif NAN in values:
            yield name, len(values), NAN, NAN, min(
                value for value in values if value is not NAN
            ), NAN, None, None
        else:
            agg_funcs = (statistics.fmean, statistics.stdev, min, max)
            yield name, len(values), *(
                float(agg(values)) for agg in agg_funcs
            ), None, None


@expected
def preview_users(shop):
    sorted_rows = sorted(
        (user.row for user in shop.users),
        key=lambda row: [(v is None, v is NAN, v) for v in row],
    )
    return [(row_number, *row) for row_number, row in enumerate(sorted_rows[:5], 1)]


@expected
def users_without_id(shop):
    return [user.row for user in shop.users if user.id is None]


@expected
def missing_value_patterns(shop):
    patterns = Counter(tuple(user.missing) for user in shop.users)
    return [
        (",".join(columns), len(columns), n, n / len(shop.users))
        for columns, n in patterns.items()
    ]


@expected
def phone_letter_causes(shop):
    return Counter(
        word
        for user in shop.users
        for word in re.findall("[A-Za-z]+", user.phone_number or "")[:1]
    ).items()


@expected
def shard_quality_report(shop):
    for shard, users in group_by(shop.users, lambda user: user.shard):
        clean = sum(user.clean for user in distinct(users))
        incomplete = sum(bool(user.missing) for user in users)
        yield shard, len(users), len(users) - len(
            distinct(users)
        ), incomplete, clean, clean / len(users)


@expected
def conflicting_user_ids(shop):
    for user_id, users in group_by(shop.users, lambda user: user.id):
        columns = ("age", "income", "gender", "registration_date", "phone_number")
        distinct_counts = [
            len({getattr(user, column) for user in users} - {None, NAN})
            for column in columns
        ]
        if user_id is not None and max(distinct_counts) > 1:
            yield user_id, len(users), *distinct_counts


@expected
def near_duplicate_report(shop):
    for index, column in enumerate(schemas.USER_SCHEMA.names):
        groups = Counter(
            user.row[:index] + user.row[index + 1 :] for user in distinct(shop.users)
        )
        yield column, sum(n > 1 for n in groups.values()), groups.total() - len(groups)


def loss(before, after):
    return (
        len(before),
        len(after),
        len(before) - len(after),
        1 - len(after) / len(before),
    )


@expected
def dedup_report(shop):
    return [loss(shop.users, distinct(shop.users))]


@expected
def incomplete_report(shop):
    return [loss(shop.users, [user for user in shop.users if not user.missing])]


@expected
def cleaning_funnel(shop):
    deduped = distinct(shop.users)
    stage_rows = (
        shop.users,
        deduped,
        [u for u in deduped if not u.missing],
        [u for u in deduped if u.clean],
    )
    for step, (stage, rows) in enumerate(
        zip(("duplicates", "incomplete", "outliers"), pairwise(stage_rows)), 1
    ):
        yield step, stage, *loss(*rows), f"{loss(*rows)[2]:,}"


@expected
def classify_catalog(shop):
    return [
        (item.id, item.category, item.price, item.code, item.label)
        for item in shop.catalog.values()
    ]


@expected
def unknown_products(shop):
    unmatched = (
        (item_id, user)
        for user in shop.users
        for item_id in set(user.ids)
        if item_id not in shop.catalog
    )
    for product_id, pairs in group_by(unmatched, lambda pair: pair[0]):
        if product_id is not None:
            item_count = sum(user.ids.count(product_id) for _, user in pairs)
            yield product_id, item_count, len(pairs), sum(
                not user.items for _, user in pairs
            )


@expected
def order_build_report(shop):
    outcomes = ("rejected", "empty", "unmatched", "partial", "complete")

    def get_outcome(user):
        conditions = [
            bool(user.rejection),
            not user.ids,
            not user.items,
            len(user.items) < len(user.ids),
            True,
        ]
        return outcomes[conditions.index(True)]

    for outcome in outcomes:
        users = [user for user in shop.users if get_outcome(user) == outcome]
        yield outcome, len(users), sum(len(user.ids) for user in users), sum(
            len(user.items) for user in users
        )


@expected
def rule_threshold_sweep(shop):
    for family, entries in group_by(
        cells(shop.orders).items(), lambda entry: entry[0][0]
    ):
        metrics = [
            values[1:3]
            for (_, lhs, rhs), values in entries
            if family != "category" or lhs != rhs
        ]
        for thresholds in product(
            (0.001, 0.005, 0.01, 0.02, 0.05), (0.2, 0.3, 0.4, 0.5, 0.6, 0.7)
        ):
            yield family, *thresholds, sum(
                supp >= thresholds[0] and conf >= thresholds[1]
                for supp, conf in metrics
            )


@expected
def top_categories_report(shop):
    def format_percent(count, total, decimals):
        return (
            f"{float(round(Fraction(100 * count, total or 1), decimals)):.{decimals}f}%"
        )

    for family in ("payment", "refund"):
        pairs = [
            (label, item.label)
            for order, _, item in explode_items(shop.orders)
            if (label := getattr(order, family))
        ]
        antecedent_counts, category_counts = (Counter(side) for side in zip(*pairs))
        antecedents = {
            label for (kind, _), label in shop.labels.items() if kind == family
        } | antecedent_counts.keys()
        top_categories = sorted(
            category_counts, key=lambda category: (-category_counts[category], category)
        )[:3]
        for (rank, category), antecedent in product(
            enumerate(top_categories, 1), antecedents
        ):
            n = pairs.count((antecedent, category))
            percentages = format_percent(n, len(shop.orders), 2), format_percent(
                n, antecedent_counts[antecedent], 0
            )
            yield family, category, antecedent, rank, n, *percentages


def category_pairs(orders):
    return {
        cell[1:]: values
        for cell, values in cells(orders).items()
        if cell[0] == "category" and cell[1] != cell[2]
    }


@expected
def demographic_category_rules(shop):
    eligible_users = (
        user
        for user in shop.users
        if user.order and user.gender is not None and user.age in range(121)
    )
    for segment, users in group_by(
        eligible_users, lambda user: (user.gender, user.age // 10 * 10)
    ):
        for pair, (*metrics, is_rule) in category_pairs(extract_orders(users)).items():
            if is_rule:
                yield *segment, *pair, len(users), *metrics


@expected
def cleaning_effect_on_rules(shop):
    clean_pairs = category_pairs(extract_clean_orders(shop.users))
    for pair, raw in category_pairs(extract_orders(shop.users)).items():
        clean = clean_pairs.get(pair, EMPTY_CELL_METRICS)
        yield *pair, *raw[1:3], *clean[1:3], [["neither", "clean"], ["raw", "both"]][
            raw[3]
        ][clean[3]]


@expected
def order_items(shop):
    for order, pos, item in explode_items(shop.orders):
        item_fields = item.id, item.category, item.price, item.label
        yield order.number, pos, *item_fields, order.payment, order.status, order.day, order.quarter


@expected
def high_value_items(shop):
    high_value_rows = (
        row for row in explode_items(shop.orders) if is_high_value(row[2])
    )
    return [
        (order.number, pos, item.id, item.price, item.label, order.payment)
        for order, pos, item in high_value_rows
    ]


@expected
def refunded_items(shop):
    return [
        (o.number, pos, i.id, i.price, i.label, o.refund)
        for o, pos, i in explode_items(shop.orders)
        if o.refund
    ]


@expected
def basket_compositions(shop):
    for basket, orders in group_by(shop.orders, lambda order: order.basket):
        share = len(orders) / len(shop.orders)
        mean_items = len(explode_items(orders)) / len(orders)
        yield ",".join(basket), len(basket), len(orders), share, mean_items


@expected
def quarterly_category_growth(shop):
    dated_items = explode_items(order for order in shop.orders if order.day)
    periods = dict(
        group_by(
            dated_items, lambda row: (row[0].day.year, row[0].quarter, row[2].label)
        )
    )
    for (year, *group_key), rows in periods.items():
        prior_count = len(periods.get((year - 1, *group_key), []))
        yoy_growth = (len(rows) - prior_count) / prior_count if prior_count else None
        yield year, *group_key, len(rows), sum_item_prices(
            item for _, _, item in rows
        ), prior_count, yoy_growth


@expected
def refund_rate_by_category(shop):
    overall_rate = statistics.fmean(bool(order.refund) for order in shop.orders)
    for category in {label for order in shop.orders for label in order.basket}:
        statuses = Counter(
            order.refund for order in shop.orders if category in order.basket
        )
        rate = 1 - statuses[None] / statuses.total()
        yield category, statuses.total(), statuses["FullRefund"], statuses[
            "PartialRefund"
        ], rate, rate / overall_rate


@expected
def purchase_subtotals(shop):
    def get_cube_keys(order, item):
        dimensions = (
            order.payment,
            order.refund or "None",
            str(order.quarter or "Undated"),
            item.label,
        )
        return product(*((value, "All") for value in dimensions))

    keyed_items = (
        (key, item)
        for order, _, item in explode_items(shop.orders)
        for key in get_cube_keys(order, item)
    )
    for key, rows in group_by(keyed_items, lambda row: row[0]):
        items = [item for _, item in rows]
        yield *key, len(items), sum(map(is_high_value, items)), sum_item_prices(items)


@expected
def buyer_summary(shop):
    for user_id, users in group_by(
        (u for u in shop.users if u.order and u.id is not None), lambda user: user.id
    ):
        orders, items = extract_orders(users), [
            item for user in users for item in user.items
        ]
        dates = [order.day for order in orders if order.day]
        labels = Counter(item.label for item in items)
        totals = (
            len(orders),
            len(items),
            sum_item_prices(items),
            sum(bool(order.refund) for order in orders),
        )
        yield user_id, *totals, min(dates, default=None), max(dates, default=None), max(
            sorted(labels), key=labels.get
        )


@expected
def itemset_rules(shop):
    item_rows = (
        row for row in explode_items(shop.orders) if row[2].category is not None
    )
    order_ids = {
        name: {r[0].number for r in rows}
        for name, rows in group_by(item_rows, lambda r: r[2].category)
    }
    total = len(shop.orders)
    counts = {}
    candidates = [((name,), ids) for name, ids in order_ids.items()]
    for itemset, ids in candidates:
        if len(ids) / total >= 0.02:
            counts[itemset] = len(ids)
            candidates += [
                ((*itemset, name), ids & order_ids[name])
                for name in order_ids
                if name > itemset[-1]
            ]
    for itemset, n in counts.items():
        for consequent in itemset:
            antecedent = tuple(name for name in itemset if name != consequent)
            if antecedent and (confidence := n / counts[antecedent]) >= 0.5:
                yield ",".join(
                    antecedent
                ), consequent, n, n / total, confidence, confidence * total / counts[
                    consequent,
                ]


@expected
def refund_basket_rules(shop):
    total = len(shop.orders)
    counts = Counter()
    refund_counts = Counter()
    for order in shop.orders:
        subsets = [
            subset
            for k in range(len(order.basket))
            for subset in combinations(order.basket, k + 1)
        ]
        counts.update(subsets)
        refund_counts.update(subsets if order.refund else [])
    rows = [
        (",".join(labels), counts[labels], n, n / total, n / counts[labels])
        for labels, n in refund_counts.items()
    ]
    return [row for row in rows if row[3] >= 0.005 and row[4] >= 0.4]


@expected
def delivery_to_rules(shop):
    previous_cells = cells(extract_clean_orders(shop.users))
    for cell, after in cells(extract_clean_orders(shop.users + shop.delivery)).items():
        before = previous_cells.get(cell, EMPTY_CELL_METRICS)
        metrics = (value for pair in zip(before[:3], after) for value in pair)
        yield *cell, *metrics, [["none", "new"], ["lapsed", "kept"]][before[3]][
            after[3]
        ]


@expected
def validate_order_shards(shop):
    def get_error(line):
        if line.order is None:
            return "no_items" if isinstance(line.document, dict) else "not_an_object"
        violations = {
            "category": "Other" in line.order.basket,
            "payment": line.order.payment == "Other",
            "price": any(item.price is None for item in line.order.items),
            "date": line.order.items and not line.order.day,
            "status": line.order.items and "payment_status" not in line.document,
        }
        return next(filter(violations.get, violations), None)

    yield from (
        (line.shard, line.line_text, get_error(line))
        for line in shop.lines
        if get_error(line)
    )
    yield from (
        (shard, None, "missing_shard")
        for shard in set(range(16)) - {line.shard for line in shop.lines}
    )


@expected
def trace_user_rows(shop):
    for _, (user, *duplicates) in group_by(shop.users, lambda user: user.row):
        row_key = user.id, user.shard, user.purchase_history
        yield from [(*row_key, "duplicate", "copy", 0)] * len(duplicates)
        if not user.clean:
            yield *row_key, "incomplete" if user.missing else "outlier", [
                *user.missing,
                *user.failed,
            ][0], 0
        elif not user.items:
            yield *row_key, "purchase", user.rejection or (
                "unmatched" if user.ids else "empty"
            ), 0
        else:
            yield *row_key, "order", None, len(user.items)


@expected
def compact_order_archive(shop):
    all_orders = shop.orders + [line.order for line in shop.lines if line.order]
    for month, orders in group_by(
        all_orders, lambda order: order.day.isoformat()[:7] if order.day else "undated"
    ):
        items = [item for order in orders for item in order.items]
        yield month, len(orders), sum(order.number is None for order in orders), len(
            items
        ), sum_item_prices(items)


@expected
def build_account_history(shop):
    for user_id, users in group_by(
        (user for user in shop.users + shop.delivery if user.clean),
        lambda user: user.id,
    ):
        snapshots = dict(
            sorted(
                (u.login_day, (u.age, u.income, u.gender, u.phone_number))
                for u in users
            )
        )
        change_dates = [next(dates) for _, dates in groupby(snapshots, snapshots.get)]
        for version, (valid_from, valid_to) in enumerate(
            pairwise([*change_dates, None]), 1
        ):
            yield user_id, version, *snapshots[valid_from], valid_from, valid_to


@expected
def profile_json_fields(shop):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }

    def walk(path, value):
        yield path, (
            "invalid" if value is INVALID else json_types.get(type(value), "null")
        )
        for key, member in value.items() if isinstance(value, dict) else ():
            yield from walk(f"{path}.{key}", member)
        for element in value if isinstance(value, list) else ():
            yield from walk(f"{path}[]", element)

    for column in ("purchase_history", "login_history"):
        texts = (getattr(user, column) for user in shop.users)
        rows = [
            (
                [("$", "missing")]
                if text is None
                else list(walk("$", parse_strict_json(text)))
            )
            for text in texts
        ]
        value_counts, row_counts = (
            Counter(field for row in rows for field in collect(row))
            for collect in (list, set)
        )
        yield from (
            (column, *field, value_counts[field], row_counts[field])
            for field in value_counts
        )


@expected
def association_significance(shop):
    total = len(shop.orders)
    marginal_counts = Counter()
    joint_counts = Counter()
    for order in shop.orders:
        features = [
            *product(["category"], order.basket),
            ("payment", order.payment),
            ("refund", order.refund),
        ]
        marginal_counts.update(feature for feature in features if feature[1])
        joint_counts.update(product(features, order.basket))
    rows = []
    for (antecedent, a), (consequent, b) in product(marginal_counts.items(), repeat=2):
        if consequent[0] == "category" and antecedent != consequent:
            n = joint_counts[antecedent, consequent[1]]
            marginal_product = a * b * (total - a) * (total - b)
            chi_square = (
                total * (n * total - a * b) ** 2 / marginal_product
                if marginal_product
                else None
            )
            rows.append((*antecedent, consequent[1], n, a * b / total, chi_square))
    bonferroni_alpha = 0.05 / sum(row[5] is not None for row in rows)
    for *row, chi_square in rows:
        is_significant = math.erfc(math.sqrt((chi_square or 0) / 2)) < bonferroni_alpha
        yield *row, chi_square, (
            ("more" if row[3] > row[4] else "less") if is_significant else "chance"
        )


@expected
def cohort_retention(shop):
    buyers = (
        user
        for user in shop.users
        if user.id is not None and user.order and user.order.day
    )
    active = Counter()
    for _, users in group_by(buyers, lambda user: user.id):
        months = sorted({user.order.day.replace(day=1) for user in users})
        active.update(
            (months[0], 12 * (m.year - months[0].year) + m.month - months[0].month)
            for m in months
        )
    return [
        (cohort, offset, active[cohort, 0], n, n / active[cohort, 0])
        for (cohort, offset), n in active.items()
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_python_reference(spark, sample, awkward, name):
    def compare(data_dir):
        assert_rows_equal(
            all_queries()[name](spark, data_dir),
            EXPECTED[name](ReferenceDataset(data_dir)),
            f"{name} on {data_dir}",
        )

    run_concurrently(spark, [partial(compare, sample), partial(compare, awkward)])


def test_publishes_top_categories_as_sorted_csv(spark, sample, tmp_path):
    publish_leading_categories(Dataset(spark, sample).orders(), str(tmp_path))
    for family, rows in group_by(
        top_categories_report(ReferenceDataset(sample)), lambda row: row[0]
    ):
        header, *lines = csv.reader(read_output_lines(tmp_path / family))
        assert header == [
            "category",
            "antecedent",
            "category_rank",
            "n",
            "support_percent",
            "confidence_percent",
        ]
        assert lines == [
            list(map(str, row[1:]))
            for row in sorted(rows, key=lambda row: (row[3], row[2]))
        ]
