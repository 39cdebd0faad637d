"""Tests for multi-index traversal and nearest-neighbour recall against brute force."""

import numpy as np
import pytest

from larder.llm.multi_index import Codebooks
from larder.llm.neighbours import (
    VectorIndex,
    find_nearest_neighbours,
    get_valid_vectors,
)
from tests.support import assert_rows_equal, make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def test_traversal_yields_each_cell_once_by_ascending_distance():
    vectors = np.random.default_rng(0).normal(size=(300, 7))
    codebooks = Codebooks.fit(vectors, 6)
    centroids = np.array(
        [np.concatenate([a, b]) for a in codebooks.first for b in codebooks.second]
    )
    distances = np.linalg.norm(
        centroids - vectors[0] / np.linalg.norm(vectors[0]), axis=1
    )
    assert list(codebooks.traverse(vectors[0])) == np.argsort(distances).tolist()
    assert codebooks.cell_of(vectors[:1]) == distances.argmin()


def test_search_reranks_only_probed_cells_and_preserves_float32(spark):
    vectors = (
        np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32).astype(float)
    )
    embeddings = make_df(
        spark, SCHEMA.replace("double", "float"), list(enumerate(vectors.tolist()))
    )
    index = VectorIndex.build(get_valid_vectors(embeddings), block_rows=100)
    assert dict(index.entries.dtypes)["vector"] == "array<float>"

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = index.codebooks.cell_of(vectors)
    expected = []
    for query in range(40):
        probed = np.isin(cells, list(index.codebooks.traverse(vectors[query]))[:2])
        candidates = [
            n
            for n in np.argsort(-unit_vectors @ unit_vectors[query]).tolist()
            if probed[n] and n != query
        ]
        expected += [(query, vec_id) for vec_id in candidates[:5]]
    actual = index.search(index.entries.where("vec_id < 40"), 5, depth=2)
    assert_rows_equal(actual.select("query_id", "vec_id"), expected)


def test_recall_holds_with_out_of_sample_queries_and_skewed_cell(spark, as_if_large):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16))
    vectors[2000:] = vectors[0]
    embeddings = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(
        get_valid_vectors(embeddings), sample_rows=500, block_rows=200
    )
    queries = index.entries.where("vec_id % 10 = 0")
    depth, estimated_recall = index.calibrate(queries, 5, 0.97, sample_rows=100)
    assert index.sizes.sum() == len(vectors) and depth < index.codebooks.cells / 2

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = np.round(unit_vectors @ unit_vectors.T, 12) - 3 * np.eye(
        len(unit_vectors)
    )
    nearest = np.argsort(-similarities[::10], axis=1, kind="stable")[:, :5].tolist()
    expected = {
        (10 * query, vec_id)
        for query, vec_ids in enumerate(nearest)
        for vec_id in vec_ids
    }
    actual = set(index.search(queries, 5, depth).select("query_id", "vec_id").collect())
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert estimated_recall == pytest.approx(
        len(actual & expected) / len(expected), abs=0.03
    )
    assert_rows_equal(index.search(queries, 5).select("query_id", "vec_id"), expected)


@pytest.mark.parametrize(
    "others, wanted", [([], []), ([(1, [-3.0])], [(0, 1, 1, -1.0, 1.0)])]
)
def test_returns_all_candidates_when_fewer_than_k(spark, others, wanted):
    embeddings = make_df(spark, SCHEMA, [(0, [2.0]), *others])
    assert_rows_equal(find_nearest_neighbours(embeddings, "vec_id = 0", 5), wanted)


def test_breaks_ties_between_distinct_vectors_by_id(spark):
    orthogonal = [(vec_id, [0.0, float(vec_id)]) for vec_id in range(1, 400)]
    actual = find_nearest_neighbours(
        make_df(spark, SCHEMA, [(0, [1.0, 0.0]), *orthogonal]), "vec_id = 0", 2
    )
    assert_rows_equal(actual, [(0, 1, 1, 0.0, 1.0), (0, 2, 2, 0.0, 1.0)])


def test_searches_vectors_of_different_dimensions_separately(spark):
    rows_2d = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.0])]
    rows_3d = [(10, [0.0, 0.0, 1.0]), (11, [0.0, 1.0, 0.0]), (12, [0.0, 0.0, 3.0])]
    embeddings = make_df(spark, SCHEMA, [*rows_2d, *rows_3d, (20, [1.0])])
    assert_rows_equal(
        find_nearest_neighbours(embeddings, "vec_id % 10 = 0", 2),
        [
            (0, 1, 1, 1.0, 1.0),
            (0, 2, 2, 0.0, 1.0),
            (10, 1, 12, 1.0, 1.0),
            (10, 2, 11, 0.0, 1.0),
        ],
    )
    with pytest.raises(ValueError, match="one length"):
        VectorIndex.build(get_valid_vectors(embeddings))
