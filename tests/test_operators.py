"""Compare generic operators with native windows and brute force, with hot keys spanning tasks."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from larder.operators import joins
from larder.operators.batch_ranges import compute_batch_ranges
from larder.operators.batching import split_by_id_range, get_next_batch
from larder.operators.components import connected_components
from larder.operators.constraints import (
    ConstraintError,
    find_duplicate_keys,
    find_orphan_keys,
    require_no_violations,
)
from larder.operators.intervals import interval_lookup
from larder.operators.joins import lookup, exclude_ids
from larder.operators.ordered import (
    preceding_max,
    lead_value,
    order_within_key,
    last_non_null,
    lag_value,
    running_count,
    running_max,
    running_sum,
)
from larder.operators.pairs import find_frequent_pairs
from larder.operators.surrogates import assign_surrogate_ids, assign_sequential_ids
from tests.support import assert_rows_equal, to_multiset, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("key", [["k"], []])
def test_sliced_windows_match_native_window_functions(spark, key):
    rng = Random(1)
    rows = [
        (
            rng.choice("abhhhhhhhyz"),
            n,
            rng.randrange(9) if n % 170 < 40 and n % 3 else None,
        )
        for n in range(400)
    ]
    df = make_df(spark, "k string, n int, v bigint", rows)
    ordered = order_within_key(df, key, ["n"])
    assert ordered.sliced.where("k = 'h'").select("_slice").distinct().count() > 2
    actual = ordered.where("n NOT BETWEEN 60 AND 250").annotate(
        a=lag_value("v"),
        b=lead_value("v"),
        c=running_sum("v"),
        d=running_count(),
        e=running_max("v"),
        f=preceding_max("v"),
        g=last_non_null("v"),
    )
    window = f"{'PARTITION BY k' if key else ''} ORDER BY n"
    expected_df = df.where("n NOT BETWEEN 60 AND 250").selectExpr(
        "*",
        f"lag(v) OVER ({window}) AS a",
        f"lead(v) OVER ({window}) AS b",
        f"coalesce(sum(v) OVER ({window}), 0) AS c",
        f"row_number() OVER ({window}) AS d",
        f"max(v) OVER ({window}) AS e",
        f"max(v) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS f",
        f"last(v, true) OVER ({window}) AS g",
    )
    assert to_multiset(actual.rows) == to_multiset(expected_df)


def test_interval_lookup_handles_gaps_and_half_open_intervals(spark):
    intervals = [
        ("h", 0, 10, "x"),
        ("h", 10, 20, None),
        ("h", 30, 90, "y"),
        ("z", 5, 6, "z"),
    ]
    probes = [
        (n, "h" if n % 5 else "az"[n % 2], 30 if n % 2 else n % 99 - 2)
        for n in range(400)
    ]
    actual_df = interval_lookup(
        make_df(spark, "n int, k string, t int", probes),
        make_df(spark, "k string, active_from int, active_to int, v string", intervals),
        ["k"],
        "t",
    )
    expected = {
        (key, t): value
        for key, start, end, value in intervals
        for t in range(start, end)
    }
    assert_rows_equal(
        actual_df, [(n, key, t, expected.get((key, t))) for n, key, t in probes]
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr(
        "string(id) AS k", "if(id < 100, id + 1, NULL) AS id"
    )
    assigned = to_multiset(assign_surrogate_ids(df, ["k"], 100), "k", "id")
    assert assigned == to_multiset(
        assign_surrogate_ids(df.repartition(7), ["k"], 100), "k", "id"
    )
    assert len({row_id for _, row_id in assigned}) == 500
    assert all(
        row_id == int(key) + 1 if int(key) < 100 else row_id > 100
        for key, row_id in assigned
    )


def test_sequential_ids_have_no_gaps(spark):
    df = spark.range(300).selectExpr("id * id AS arrival").repartition(5)
    assert_rows_equal(
        assign_sequential_ids(df, ["arrival"], 10),
        [(n + 11, n * n) for n in range(300)],
    )


def test_lookup_keeps_rows_with_null_keys_unmatched(spark):
    df = make_df(spark, "k string", [("a",), ("",), (None,)])
    lookup_df = make_df(spark, "k string, v int", [("", 1), (None, 2)])
    assert_rows_equal(
        lookup(df, lookup_df, ["k"]), [("a", None), ("", 1), (None, None)]
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_exclude_ids_above_and_below_broadcast_threshold(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    excluded_df = make_df(spark, "id bigint", [(1,), (1,), (3,)])
    assert_rows_equal(exclude_ids(spark.range(4), excluded_df, "id"), [(0,), (2,)])


def test_next_batch_counts_distinct_rows_despite_leading_duplicates(spark):
    df = make_df(
        spark, "n bigint, t bigint", [(0, 0), *[(1, 1)] * 50, (2, 2), (3, 2), (4, 3)]
    )
    assert_rows_equal(get_next_batch(df, "t", 0, 2), [(1, 1), (2, 2), (3, 2)])
    assert get_next_batch(df, "t", 3, 2).isEmpty()


def test_split_by_id_range_returns_ascending_batches_covering_all_rows(spark):
    batches = [
        sorted(row.id for row in df.collect())
        for df in split_by_id_range(spark.range(90), "id", 3)
    ]
    assert sum(batches, []) == list(range(90)) and min(map(len, batches)) > 20


@pytest.mark.parametrize(
    ("size", "block_rows"), [(7, 10), (25, 4), (1, 50), (7, 10_000)]
)
def test_compute_batch_ranges_matches_sequential_batching(spark, size, block_rows):
    rng = Random(size)
    counts = [
        (key, t, rng.choice([1, 1, 1, 2, 3, 40])) for key in "ab" for t in range(60)
    ]
    expected = []
    for key in "ab":
        batch_number, cursor, batch_rows = 1, None, 0
        for _, position, row_count in (row for row in counts if row[0] == key):
            batch_rows += row_count
            if batch_rows >= size or position == 59:
                expected.append((key, batch_number, cursor, position, batch_rows))
                batch_number = batch_number + 1
                cursor = position
                batch_rows = 0
    backlog_df = make_df(spark, "k string, position bigint, rows bigint", counts)
    assert_rows_equal(
        compute_batch_ranges(backlog_df, ["k"], size, block_rows=block_rows, fan_in=8),
        expected,
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1000, 1200)),
        (7000, 7000),
    ]
    actual_df = connected_components(
        make_df(spark, "a int, b int", edges + edges[:9]), "a", "b"
    )
    hub_component = [(n, 1000) for n in (*range(1001, 1200), 1500)]
    assert_rows_equal(actual_df, [(n, 0) for n in range(1, 300)] + hub_component)


@pytest.mark.parametrize(("min_baskets", "block_items"), [(3, 4), (1, 4), (3, 128)])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets, block_items):
    rng = Random(3)
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 3, 4, 5, 9, 25])) for _ in range(40)
    ]
    baskets += [baskets[0]] * 3 + [list(range(60))]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows_equal(
        find_frequent_pairs(
            make_df(spark, "basket int, item int", rows), min_baskets, block_items
        ),
        [
            (a, b, n, support[a], support[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_key_constraints_ignore_nulls_and_raise_on_violations(spark):
    df = make_df(
        spark, "n int, k string", [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, None)]
    )
    orphans_df = find_orphan_keys(
        df, make_df(spark, "k string", [("b",), ("b",), (None,)]), ["k"]
    )
    assert_rows_equal(find_duplicate_keys(df, ["k"]), [("a", 2)])
    assert_rows_equal(orphans_df, [("a", 1)])
    require_no_violations(orphans_df.limit(0), "orphans")
    with pytest.raises(ConstraintError, match="orphans, for example"):
        require_no_violations(orphans_df, "orphans")
