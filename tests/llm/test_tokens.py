"""Tests for tokenization, directly addressable codes, token files and sequence packing."""

import json
import math
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm import direct_codes, packing
from larder.llm.jobs import PACKING_VOCABULARY, STORAGE_VOCABULARY
from larder.llm.tokenization import CachingEncoder, get_vocabulary_path
from tests.llm import brute_force
from tests.support import to_multiset, make_df

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sAZ9é日Σİ😀\u00a0\u0085\u2003\u3000\u0301\u0338\x1c",
    "'re",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


@cache
def encoders(vocabulary, prefix_space):
    config = json.loads(
        Path(get_vocabulary_path(vocabulary)).read_text(encoding="utf-8")
    )
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return CachingEncoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


@pytest.mark.parametrize(
    "vocabulary, prefix_space",
    [
        (STORAGE_VOCABULARY, False),
        (PACKING_VOCABULARY, False),
        (STORAGE_VOCABULARY, True),
    ],
)
@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, prefix_space, values):
    encoder, tokenizer = encoders(vocabulary, prefix_space)
    ids, offsets = encoder.encode(pa.array(["skipped", *values])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in values]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, database=None)
@given(st.integers(0, 3000), st.floats(1.05, 3), st.integers(0, 2**32 - 1))
def test_direct_codes_round_trip_with_bulk_and_random_access(count, skew, largest):
    rng = np.random.default_rng(count)
    values = np.minimum(rng.zipf(skew, count) - 1, largest).astype(np.uint32)
    codes = direct_codes.DirectCodes(direct_codes.encode(values))
    indices = rng.permutation(count)
    assert np.array_equal(codes.all(), values)
    assert np.array_equal(codes.at(indices), values[indices])


def test_direct_codes_compress_mostly_small_values():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 50_000).astype(
        np.uint32
    )
    assert len(direct_codes.find_optimal_widths(values)) > 2
    assert direct_codes.encode(values).nbytes < 0.55 * 2 * len(values)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = packing.pack_best_fit([5, 7, 3, 4, 2], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 2], [0, 0, 7, 5, 0])


def test_merging_underfull_bins_recovers_capacity_wasted_by_small_groups(spark):
    rng = random.Random(5)
    rows = [(doc_id, 0, rng.randrange(1, 12)) for doc_id in range(1000)]
    chunks = make_df(spark, "doc_id bigint, piece int, length bigint", rows)
    packed = packing.pack_chunks(chunks, 100, group_items=20, fan_in=4).toArrow()
    assert to_multiset(packed, *chunks.columns) == to_multiset(chunks)
    min_sequences = math.ceil(sum(length for *_, length in rows) / 100)
    assert brute_force.check_sequences(packed.to_pylist(), 100) <= min_sequences + 3
    repacked = packing.pack_chunks(chunks.repartition(5), 100, group_items=20, fan_in=4)
    assert to_multiset(repacked) == to_multiset(packed)


def test_forwarding_only_least_full_bins_does_not_increase_sequence_count(
    spark, monkeypatch
):
    rng = random.Random(7)
    lengths = [
        rng.randrange(51, 70) if n % 4 else rng.randrange(30, 51) for n in range(2000)
    ]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    chunks = make_df(spark, "doc_id bigint, piece int, length bigint", rows)

    def count_sequences():
        packed = packing.pack_chunks(chunks, 100, group_items=128, fan_in=4).toArrow()
        assert to_multiset(packed, *chunks.columns) == to_multiset(chunks)
        return brute_force.check_sequences(packed.to_pylist(), 100)

    count_with_limit = count_sequences()
    map_batches = packing.map_batches
    # The last argument limits how many bins a group may forward for merging.
    monkeypatch.setattr(
        packing, "map_batches", lambda *args: map_batches(*args[:-1], len(rows))
    )
    assert count_with_limit == count_sequences()
