"""Exact co-occurrence counts for frequent item pairs, avoiding pair explosion in huge baskets.

Three lossless reductions run before any pair is generated. Items below the minimum support are
dropped. Identical baskets are expanded once, with a weight. Finally, by the prefix filter of
similarity joins (Chaudhuri et al., 2006), a pair that shares n baskets shares one outside the n - 1
largest of either item, so those are only probed for candidate pairs found elsewhere. The remaining
baskets are split into blocks of bounded size.
"""

from pyspark.sql import DataFrame

from larder.functions.expressions import alias_expressions
from larder.operators.joins import lookup, union_all
from larder.storage.scratch import materialize

_ITEMS_PER_BLOCK = 128


def _generate_intra_block_pairs(blocks: DataFrame) -> DataFrame:
    weighted = blocks.groupBy("items").agg(*alias_expressions(shared="count(*)"))
    return weighted.selectExpr("*", "posexplode(items) AS (index, item_a)").selectExpr(
        "item_a", "explode(slice(items, index + 2, size(items))) AS item_b", "shared"
    )


def _generate_cross_block_pairs(blocks: DataFrame) -> DataFrame:
    replicated_blocks = blocks.where("block > 0").selectExpr(
        "basket", "explode(sequence(0, block - 1)) AS block", "items AS others"
    )
    block_pairs = lookup(replicated_blocks, blocks, ["basket", "block"], "inner")
    return (
        block_pairs.selectExpr("explode(items) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "least(one, other) AS item_a",
            "greatest(one, other) AS item_b",
            "1L AS shared",
        )
    )


def _blocks(basket_items: DataFrame, items_per_block: int) -> DataFrame:
    block_expr = (
        f"pmod(xxhash64(item), (size + {items_per_block - 1}) div {items_per_block})"
    )
    grouped = basket_items.groupBy("basket", *alias_expressions(block=block_expr))
    return grouped.agg(*alias_expressions(items="sort_array(collect_list(item))"))


def _sum_pair_counts(*pairs: DataFrame) -> DataFrame:
    return (
        union_all(pairs)
        .groupBy("item_a", "item_b")
        .agg(*alias_expressions(shared="sum(shared)"))
    )


def _count_with_large_baskets(
    basket_items: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
    items_per_block: int,
) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY item ORDER BY size DESC, basket) AS rank"
    )
    deferred = materialize(
        large_basket_items.selectExpr("item", "basket", rank_expr)
        .where(f"rank < {min_baskets}")
        .drop("rank")
    )
    prefix_items = basket_items.join(deferred, ["item", "basket"], "left_anti")
    blocks = materialize(_blocks(prefix_items, items_per_block))
    candidates = materialize(
        _sum_pair_counts(
            _generate_intra_block_pairs(blocks), _generate_cross_block_pairs(blocks)
        )
    )
    deferred_by_item = deferred.groupBy("item").agg(
        *alias_expressions(baskets="collect_list(basket)")
    )

    def build_probes(join_column: str, probe_column: str) -> DataFrame:
        matched = lookup(
            candidates,
            deferred_by_item.withColumnRenamed("item", join_column),
            [join_column],
            "inner",
        )
        return matched.selectExpr(
            "item_a", "item_b", "explode(baskets) AS basket", f"{probe_column} AS item"
        )

    probes = build_probes("item_a", "item_b").unionByName(
        build_probes("item_b", "item_a")
    )
    confirmed = lookup(
        probes,
        large_basket_items.select("basket", "item"),
        ["basket", "item"],
        "left_semi",
    )
    deferred_counts = (
        confirmed.drop("item").distinct().selectExpr("item_a", "item_b", "1L AS shared")
    )
    return _sum_pair_counts(candidates, deferred_counts)


def find_frequent_pairs(
    df: DataFrame, min_baskets: int, items_per_block: int = _ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``df`` has one row per ``basket`` and ``item`` and is read several times. ``shared`` counts the
    baskets containing the pair; ``baskets_a`` and ``baskets_b`` count those containing each item.
    """
    support = df.groupBy("item").agg(*alias_expressions(baskets="count(*)"))
    support = support.where(f"baskets >= {min_baskets}")
    frequent_items = lookup(df, support, ["item"], "left_semi")
    basket_sizes = (
        frequent_items.groupBy("basket")
        .agg(*alias_expressions(size="count(*)"))
        .where("size > 1")
    )
    basket_items = materialize(
        lookup(frequent_items, basket_sizes, ["basket"], "inner")
    )
    large_basket_items = basket_items.where(f"size > {items_per_block}")
    if large_basket_items.isEmpty():
        pairs = _sum_pair_counts(
            _generate_intra_block_pairs(_blocks(basket_items, items_per_block))
        )
    else:
        pairs = _count_with_large_baskets(
            basket_items, large_basket_items, min_baskets, items_per_block
        )
    pairs = pairs.where(f"shared >= {min_baskets}")
    for suffix in "ab":
        pairs = lookup(
            pairs,
            support.toDF(f"item_{suffix}", f"baskets_{suffix}"),
            [f"item_{suffix}"],
        )
    return pairs
