"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Each vector is assigned to a cell. Cells are concatenated and split into evenly sized blocks, so a
large cell spans several blocks. Each query traverses its nearest cells and is routed to their
blocks along with its search radius. In each block, entries in cells within that radius are reranked
by exact cosine similarity. The number of cells to probe is calibrated against an exhaustive search
on a sample of the queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from math import ceil, isqrt
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, lit, size

from larder.llm.arrays import (
    count_prior_occurrences,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from larder.llm.corpus import deterministic_sample, deduplicate_by_key
from larder.llm.multi_index import Codebooks
from larder.llm.tasks import Batches, Columns, map_batches
from larder.operators.joins import union_all
from larder.operators.parallelism import get_shuffle_partitions
from larder.storage.scratch import materialize

log = logging.getLogger(__name__)

# Cell sizes are collected and broadcast, so the cell count is capped at this value squared.
MAX_CENTROIDS = 512

_ENTRIES_PER_CELL = 32
_MIN_BLOCK_ROWS = 1024
# Per-task memory limit, applied separately to a block's vector elements and to cosine scores.
_MAX_BATCH_ELEMENTS = 1 << 22
# Rounding in a matrix product can make equal cosines or distances differ by this much.
_ROUNDING_TOLERANCE = 1e-12


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for each valid embedding.

    A vector is invalid if it is null, zero, or has a null or non-finite element. Rows with a null
    ``vec_id`` are dropped, and the rest are deduplicated by ``vec_id``. Float vectors are stored and
    shuffled as floats, and upcast to double only inside a task.
    """
    deduplicated = deduplicate_by_key(
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id"
    )
    squared_norm_expr = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
    valid_embeddings = deduplicated.where(
        f"nullif({squared_norm_expr}, 0) < double('inf')"
    )
    element_type = (
        "float"
        if dict(deduplicated.dtypes)["embedding"] == "array<float>"
        else "double"
    )
    return valid_embeddings.selectExpr(
        "vec_id", f"CAST(embedding AS array<{element_type}>) AS vector"
    )


def _get_vector_schema(vectors: DataFrame) -> str:
    return f"vec_id bigint, vector {dict(vectors.dtypes)['vector']}"


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["vector"]), np.float64).reshape(
        len(rows), -1
    )


def _file_vectors(batches: Batches, codebooks: Codebooks) -> Columns:
    for batch in batches:
        cells = codebooks.cell_of(_to_matrix(batch))
        yield {"vec_id": batch["vec_id"], "vector": batch["vector"], "cell": cells}


def _select_probe_cells(
    nearest_cells: Iterator[int], cell_sizes: np.ndarray, depth: int, k: int
) -> np.ndarray:
    """Select the ``depth`` nearest cells, adding more until they contain over ``k`` entries."""
    cells = list(islice(nearest_cells, depth))
    num_entries = cell_sizes[cells].sum()
    while num_entries <= k and (cell := next(nearest_cells, None)) is not None:
        cells.append(cell)
        num_entries += cell_sizes[cell]
    return np.array(cells)


def _probe(
    batches: Batches,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    block_rows: int,
    depth: int,
    k: int,
) -> Columns:
    """For each query, yield one row per block that overlaps its ``depth`` nearest cells."""
    offsets = lengths_to_offsets(cell_sizes)
    first_blocks = offsets[:-1] // block_rows
    blocks_per_cell = np.where(
        cell_sizes > 0, (offsets[1:] - 1) // block_rows - first_blocks + 1, 0
    )
    cells = np.arange(codebooks.cells)
    for batch in batches:
        for row_idx, vector in enumerate(_to_matrix(batch)):
            if depth < codebooks.cells:
                cells = _select_probe_cells(
                    codebooks.traverse(vector), cell_sizes, depth, k
                )
            blocks = np.unique(
                concat_ranges(first_blocks[cells], blocks_per_cell[cells])
            )
            repeated_query = batch.take(np.full(len(blocks), row_idx))
            yield {
                "block": blocks,
                "vec_id": repeated_query["vec_id"],
                "vector": repeated_query["vector"],
                "radius": np.full(
                    len(blocks), codebooks.distances(vector[None], cells).max()
                ),
            }


class _IndexBlock:
    """The index entries of one block, sorted by cell and id.

    Only the first ``k + 1`` copies of a vector are kept, as later ones can't be in any top ``k``.
    """

    def __init__(self, entries: pa.RecordBatch, codebooks: Codebooks, k: int):
        vectors = _to_matrix(entries)
        vector_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
        keep_mask = (
            count_prior_occurrences(np.unique(vector_bytes, return_inverse=True)[1])
            <= k
        )
        self._codebooks, self._k = codebooks, k
        self._ids, self._cells = (
            entries[name].to_numpy()[keep_mask] for name in ("vec_id", "cell")
        )
        self._edges = np.append(run_starts(self._cells), len(self._cells))
        self._vectors = vectors[keep_mask]
        self._norms = np.linalg.norm(self._vectors, axis=1)

    def __len__(self) -> int:
        return len(self._ids)

    def rerank(self, probes: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return each query's ``k`` nearest entries from the cells within its ``radius``.

        Matrix products select candidates, which are then rescored pairwise so that ties are exact.
        """
        queries = _to_matrix(probes)
        query_ids = probes["vec_id"].to_numpy()
        query_norms = np.linalg.norm(queries, axis=1)
        cosines = self._products(
            queries / query_norms[:, None], probes["radius"].to_numpy()
        )
        cosines /= self._norms
        cosines[query_ids[:, None] == self._ids] = -np.inf
        effective_k = min(self._k, len(self._ids))
        thresholds = (
            np.partition(cosines, -effective_k, axis=1)[:, [-effective_k]]
            - _ROUNDING_TOLERANCE
        )
        query_idx, entry_idx = np.nonzero(cosines > thresholds)
        num_batches = len(query_idx) * queries.shape[1] // _MAX_BATCH_ELEMENTS + 1
        pair_batches = zip(
            np.array_split(query_idx, num_batches),
            np.array_split(entry_idx, num_batches),
        )
        dot_products = [
            (queries[q_idx] * self._vectors[e_idx]).sum(axis=1)
            for q_idx, e_idx in pair_batches
        ]
        scores = np.concatenate(dot_products) / (
            query_norms[query_idx] * self._norms[entry_idx]
        )
        top_k = np.lexsort((self._ids[entry_idx], -scores, query_idx))[
            count_prior_occurrences(query_idx) < self._k
        ]
        return {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": self._ids[entry_idx[top_k]],
            "score": scores[top_k],
            "cell": self._cells[entry_idx[top_k]],
        }

    def _products(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        distances = self._codebooks.distances(queries, self._cells[self._edges[:-1]])
        within_radius = distances.T <= radii + _ROUNDING_TOLERANCE
        dot_products = np.full((len(queries), len(self._ids)), -np.inf)
        for cell_idx in np.flatnonzero(within_radius.any(axis=1)):
            query_mask = within_radius[cell_idx]
            entry_slice = slice(*self._edges[cell_idx : cell_idx + 2])
            dot_products[query_mask, entry_slice] = (
                queries[query_mask] @ self._vectors[entry_slice].T
            )
        return dot_products


def _iter_block_runs(
    batches: Batches,
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    for batch in batches:
        blocks, is_probe = (np.asarray(batch[name]) for name in ("block", "is_probe"))
        for start, end in pairwise([*run_starts(blocks, is_probe), len(batch)]):
            yield (blocks[start], is_probe[start]), batch[start:end]


def _rerank_blocks(batches: Batches, codebooks: Codebooks, k: int) -> Columns:
    """Rerank one block at a time, buffering its entries and streaming the queries that follow."""
    block_cache: dict[int, _IndexBlock] = {}
    for (block_id, is_probe), run in groupby(
        _iter_block_runs(batches), key=lambda item: item[0]
    ):
        if not is_probe:
            block_cache = {
                block_id: _IndexBlock(
                    pa.concat_batches([rows for _, rows in run]), codebooks, k
                )
            }
        elif block_id in block_cache:
            batch_size = _MAX_BATCH_ELEMENTS // len(block_cache[block_id]) + 1
            for _, probes in run:
                for start in range(0, len(probes), batch_size):
                    yield block_cache[block_id].rerank(
                        probes[start : start + batch_size]
                    )


class Calibration(NamedTuple):
    """The number of cells to probe per query, and the recall measured at that depth."""

    depth: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """Vectors indexed by cell, with the size of each cell. Use ``build`` to create an index."""

    codebooks: Codebooks
    entries: DataFrame
    sizes: np.ndarray
    dimension: int
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 16_384,
        block_rows: int | None = None,
    ) -> "VectorIndex":
        """Index the output of ``get_valid_vectors``, fitting codebooks on ``sample_rows`` vectors.

        A query is replicated to every block it probes, so by default blocks are as large as the
        shuffle partition count and task memory allow.

        All vectors must have the same dimension, and only queries of that dimension return results.
        """
        (dimension, num_vectors), *other_dimensions = vectors.groupBy(
            size("vector")
        ).count().take(2) or [(1, 0)]
        if other_dimensions:
            raise ValueError("an index holds vectors of one length")
        sample = deterministic_sample(vectors, ["vec_id"], sample_rows).toArrow()
        num_centroids = min(isqrt(num_vectors // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
        codebooks = Codebooks.fit(
            _to_matrix(sample) if num_vectors else np.ones((1, 1)), num_centroids
        )
        schema = f"{_get_vector_schema(vectors)}, cell int"
        entries = materialize(map_batches(vectors, _file_vectors, schema, codebooks))
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cells, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        rows_per_partition = max(
            num_vectors // get_shuffle_partitions(vectors.sparkSession), _MIN_BLOCK_ROWS
        )
        block_rows = (
            block_rows or min(rows_per_partition, _MAX_BATCH_ELEMENTS // dimension) + 1
        )
        return cls(codebooks, entries, cell_sizes, dimension, block_rows)

    def _blocks(self) -> DataFrame:
        cells = pa.table(
            [
                np.arange(len(self.sizes), dtype=np.int32),
                lengths_to_offsets(self.sizes)[:-1],
                self.sizes,
            ],
            ["cell", "before", "size"],
        )
        cell_layout = broadcast(self.entries.sparkSession.createDataFrame(cells))
        block_expr = (
            f"(before + pmod(xxhash64(vec_id), size)) DIV {self.block_rows} AS block"
        )
        return self.entries.join(cell_layout, "cell").selectExpr(
            block_expr, "vec_id", "vector", "cell"
        )

    def search(self, queries: DataFrame, k: int, depth: int | None = None) -> DataFrame:
        """Find the ``k`` nearest entries in each query's ``depth`` nearest cells (default: all).

        Returns ``query_id``, a one-based ``rank``, ``vec_id``, the exact cosine similarity as
        ``score``, and the entry's ``cell``. An entry with the same id as the query is excluded, and
        ties are broken by lower id. Returns no rows if the index or ``queries`` is empty.
        """
        valid_queries = queries.where(size("vector") == self.dimension).select(
            "vec_id", "vector"
        )
        schema = f"block bigint, {_get_vector_schema(valid_queries)}, radius double"
        probe_args = (
            self.codebooks,
            self.sizes,
            self.block_rows,
            depth or self.codebooks.cells,
            k,
        )
        entries_and_probes = union_all(
            [self._blocks(), map_batches(valid_queries, _probe, schema, *probe_args)]
        )
        num_blocks = int(self.sizes.sum()) // self.block_rows + 1
        sorted_rows = (
            entries_and_probes.selectExpr("*", "cell IS NULL AS is_probe")
            .repartitionById(num_blocks, col("block").cast("int"))
            .sortWithinPartitions("block", "is_probe", "cell", "vec_id")
        )
        schema = "query_id bigint, vec_id bigint, score double, cell int"
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        candidates = map_batches(sorted_rows, _rerank_blocks, schema, self.codebooks, k)
        return candidates.selectExpr(
            "query_id", rank_expr, "vec_id", "score", "cell"
        ).where(f"rank <= {k}")

    def _true_depths(self, sample: DataFrame, k: int) -> list[np.ndarray]:
        """For each sampled query, return the probe depth needed to reach each exact neighbour."""
        ground_truth = self.search(sample, k).groupBy(col("query_id").alias("vec_id"))
        true_cells = ground_truth.agg(collect_list("cell").alias("cells"))
        required_depths = []
        all_cells = np.arange(self.codebooks.cells)
        for query in sorted(true_cells.join(sample, "vec_id").collect()):
            (distances,) = self.codebooks.distances(np.array([query.vector]), all_cells)
            required_depths.append(
                (distances <= distances[query.cells, None]).sum(axis=1)
            )
        return required_depths

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_rows: int = 256
    ) -> Calibration:
        """Find the minimum probe depth that achieves ``recall`` on ``sample_rows`` queries.

        Recall at that depth is measured on a holdout sample of the same size. If there are too few
        queries for a holdout, it is measured on all of them, and so is exact rather than estimated.
        """
        sample = materialize(deterministic_sample(queries, ["vec_id"], 2 * sample_rows))
        tuning_depths = test_depths = required_depths = self._true_depths(sample, k)
        if not required_depths:
            return Calibration(self.codebooks.cells, 1.0)
        if len(required_depths) == 2 * sample_rows:
            tuning_depths = required_depths[::2]
            test_depths = required_depths[1::2]
        sorted_depths = np.sort(np.concatenate(tuning_depths))
        depth = int(sorted_depths[ceil(recall * len(sorted_depths)) - 1])
        measured_recall = float(np.mean(np.concatenate(test_depths) <= depth))
        log.info(
            "recall %.3f within %d of %d cells",
            measured_recall,
            depth,
            self.codebooks.cells,
        )
        return Calibration(depth, measured_recall)


def find_nearest_neighbours(
    embeddings: DataFrame, query_predicate: str, k: int, recall: float = 0.97
) -> DataFrame:
    """Index all embeddings and find the neighbours of those matching the SQL ``query_predicate``.

    Cosine similarity is undefined for vectors of different dimensions, so each dimension is searched
    separately. Every row includes the overall ``measured_recall``: the mean of the per-dimension
    recalls from ``VectorIndex.calibrate``, weighted by the expected number of neighbours.
    See ``get_valid_vectors`` and ``VectorIndex.search`` for how invalid rows and ties are handled.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    vectors = get_valid_vectors(embeddings)
    expected_neighbours = expr(
        f"count_if({query_predicate}) * least(count(*) - 1, {k}) AS neighbours"
    )
    dimensions = (
        vectors.groupBy(size("vector")).agg(expected_neighbours).where("neighbours > 0")
    )
    # If no neighbours are expected, search an empty index to preserve the output schema.
    neighbour_counts = dict(sorted(dimensions.collect())) or {0: 1}
    results, recalls = [], []
    for dimension in neighbour_counts:
        index = VectorIndex.build(vectors.where(size("vector") == dimension))
        queries = index.entries.where(query_predicate)
        calibration = index.calibrate(queries, k, recall)
        results.append(index.search(queries, k, calibration.depth).drop("cell"))
        recalls.append(calibration.recall)
    measured_recall = fmean(recalls, list(neighbour_counts.values()))
    return union_all(results).withColumn("measured_recall", lit(measured_recall))
