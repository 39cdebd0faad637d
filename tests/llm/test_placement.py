"""Tests for source mixing and sharding against sequential reference implementations."""

import math
import random
from bisect import bisect_left
from collections import Counter
from itertools import cycle, islice

import pytest

from larder.llm.mixing import DEFAULT_SOURCE, interleave, compute_tempered_weights
from larder.llm.pfair import schedule_period
from larder.llm.sharding import assign_shards
from tests.llm import brute_force
from tests.support import make_df


def make_documents_by_source(spark, sizes):
    return make_df(
        spark,
        "doc_id bigint, source string",
        list(enumerate(Counter(sizes).elements())),
    )


def schedule_earliest_deadline_first(weights, block_counts):
    """Return the source for each slot, stopping when the next source due is exhausted."""
    period = sum(weights.values())
    scheduled = Counter()
    order = []
    while True:
        released = (
            s
            for s in sorted(weights)
            if scheduled[s] * period // weights[s] <= len(order)
        )
        source = min(
            released, key=lambda s: -(-(scheduled[s] + 1) * period // weights[s])
        )
        if scheduled[source] == block_counts[source]:
            return order
        scheduled[source] += 1
        order.append(source)


@pytest.mark.parametrize("block_rows", [1, 4])
def test_interleave_matches_earliest_deadline_first_schedule(
    spark, as_if_large, block_rows
):
    # Without release times, the highest-weight source would run several blocks ahead.
    weights = {"web": 23, "it's": 3, "a": 1, "b": 1, "c": 1, "d": 1, "e": 1}
    sizes = {**dict.fromkeys(weights, 70), "web": 600, "unwanted": 5}
    mix = interleave(
        make_documents_by_source(spark, sizes), {**weights, "absent": 9}, block_rows
    )
    rows = mix.toArrow().to_pylist()
    brute_force.check_schedule(rows)
    slot_sizes = Counter(
        (row["slot"], row["source"]) for row in rows if row["selected"]
    )
    block_counts = {source: -(-size // block_rows) for source, size in sizes.items()}
    assert [
        source for _, source in sorted(slot_sizes)
    ] == schedule_earliest_deadline_first(weights, block_counts)
    assert max(slot_sizes.values()) == block_rows and len(rows) == sum(sizes.values())
    assert {row["source"] for row in rows if row["slot"] is None} == {"unwanted"}


@pytest.mark.parametrize("seed, range_slots", [(0, 1), (1, 7), (2, 64)])
def test_schedule_matches_sequential_reference_for_any_range_size(
    spark, seed, range_slots
):
    rng = random.Random(seed)
    weight_counts = Counter([400, *(int(2 ** rng.uniform(0, 7)) for _ in range(60))])
    weights = {
        (weight, member): weight
        for weight in weight_counts
        for member in range(weight_counts[weight])
    }
    weights_df = make_df(
        spark, "weight bigint", [(weight,) for weight in weights.values()]
    )
    schedule = schedule_period(weights_df, sum(weights.values()), range_slots).collect()
    actual = sorted((row.first_slot, (row.weight, row.member)) for row in schedule)
    assert actual == list(enumerate(schedule_earliest_deadline_first(weights, weights)))


def count_selected_by_source(mix):
    return dict(mix.where("selected").groupBy("source").count().collect())


def test_unweighted_sources_share_default_weight(spark):
    sizes = {"hot": 800, "usual": 180, "tiny": 9, "tinier": 6, None: 5}
    mix = interleave(
        make_documents_by_source(spark, sizes),
        {"hot": 40, "usual": 18, DEFAULT_SOURCE: 2},
    )
    # The schedule runs for ten full periods plus two slots before an exhausted source is due.
    assert count_selected_by_source(mix) == {**sizes, "hot": 402}


def test_tempering_downweights_only_oversized_source(spark):
    sizes = {"hot": 800, "usual": 180, "tiny": 9, "tinier": 6, None: 5}
    assert dict(
        compute_tempered_weights(make_documents_by_source(spark, sizes)).collect()
    ) == {**sizes, "hot": 400}


def test_long_tail_does_not_downweight_typical_sources(spark):
    sizes = {
        **{f"site {n}": 500 for n in range(20)},
        **{f"page {n}": 1 for n in range(1000)},
    }
    weights = compute_tempered_weights(
        make_documents_by_source(spark, {**sizes, "hot": 4500})
    )
    assert dict(weights.collect()) == {**sizes, "hot": 1500}


def test_interleave_meets_quotas_for_thousands_of_skewed_sources(spark):
    sizes = {"hot": 30_000, **{f"site {n}": 5 + n % 19 for n in range(2000)}}
    documents = make_documents_by_source(spark, sizes)
    mix = interleave(documents, compute_tempered_weights(documents))
    selected_counts = count_selected_by_source(mix)
    quota = math.ceil(math.sqrt(sizes["hot"] * sum(sizes.values()) / len(sizes)))
    assert selected_counts in ({**sizes, "hot": quota}, {**sizes, "hot": quota + 1})
    within_window = mix.where(
        "selected AND release <= slot AND slot < deadline"
    ).toArrow()
    assert sorted(within_window["slot"].to_pylist()) == list(
        range(sum(selected_counts.values()))
    )


def test_rare_sources_get_individual_shares_and_are_fully_selected(spark):
    sizes = {"web": 30_000, "books": 5000, "news": 5000, "rare": 2, None: 1}
    documents = make_documents_by_source(spark, sizes)
    rows = (
        interleave(documents, compute_tempered_weights(documents)).toArrow().to_pylist()
    )
    selected_counts = Counter(row["source"] for row in rows if row["selected"])
    assert all(
        selected_counts[source] == size
        for source, size in sizes.items()
        if source != "web"
    )
    shares = {row["source"]: row["target_share"] for row in rows}
    assert (
        shares["rare"] == 2 * shares[None] == pytest.approx(shares["books"] * 2 / 5000)
    )
    brute_force.check_schedule(rows)


def assign_shards_on_ring(keys, nodes, capacities):
    """Assign each key in order to the first shard clockwise on the hash ring with spare capacity."""
    loads, assignments = Counter(), {}
    for position, doc_id in sorted(keys):
        clockwise = islice(cycle(nodes), bisect_left(nodes, (position,)), None)
        shard = next(
            shard for _, shard in clockwise if loads[shard] < capacities[shard]
        )
        assignments[doc_id] = (shard, loads[shard])
        loads[shard] += 1
    return assignments


@pytest.mark.parametrize(
    "key, slack, capacities",
    [
        ("doc_id", 0, [143] * 6 + [142]),
        ("doc_id", 0.1, [158] * 7),
        ("if(doc_id % 3 = 0, NULL, doc_id)", 0, [143] * 6 + [142]),
    ],
)
def test_shards_match_sequential_consistent_hashing(
    spark, as_if_large, key, slack, capacities
):
    documents = spark.range(1000).toDF("doc_id")
    keys = documents.selectExpr(f"xxhash64({key})", "doc_id").collect()
    nodes = spark.range(7 * 4).selectExpr(
        "xxhash64('node', int(id DIV 4), id % 4)", "id DIV 4"
    )
    actual = (
        assign_shards(documents, 7, key, slack, virtual_nodes=4).toArrow().to_pylist()
    )
    expected = assign_shards_on_ring(
        keys, sorted(map(tuple, nodes.collect())), capacities
    )
    assert brute_force.index_by_id(actual, "shard", "slot") == expected


def test_adding_shard_reassigns_few_documents(spark):
    documents = spark.range(20_000).toDF("doc_id")
    before, after = (assign_shards(documents, count).drop("slot") for count in (20, 21))
    assert after.exceptAll(before).count() < 2.5 * 20_000 / 21
