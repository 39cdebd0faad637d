"""Tests for exact, near and substring deduplication with skewed groups and hash collisions."""

import random

import numpy as np
import pytest
from larder.llm.simhash import find_connected_components
from tests.llm import brute_force
from tests.support import assert_rows_equal, make_df


def make_binary_strings():
    rng = random.Random(1)
    strings = ["".join(rng.choices("aé", k=rng.randrange(7))) for _ in range(200)]
    return [*strings, *["aaéaa"] * 200, "a\x00", "a\x00\x00"]


def make_fingerprint_clusters():
    """Generate transitively linked chains, a dense cluster with duplicates, and singletons."""
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
        fingerprints.append(rng.choice(fingerprints[-40:]) ^ flip_mask)
    noise_bits = [1 << bit for bit in rng.sample(range(64), 18)]
    fingerprints += [
        fingerprints[0] ^ sum(rng.sample(noise_bits, rng.randrange(8)))
        for _ in range(300)
    ]
    return dict(enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()))


@pytest.mark.parametrize(
    "distance, shard_size", [(0, 4096), (2, 4096), (2, 3), (3, 20)]
)
def test_connected_components_match_brute_force(spark, distance, shard_size):
    fingerprints = make_fingerprint_clusters()
    df = make_df(spark, "doc_id bigint, fingerprint bigint", list(fingerprints.items()))
    actual = find_connected_components(df, distance, shard_size).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(actual, brute_force.components(fingerprints, distance).items())
