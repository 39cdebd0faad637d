"""Derive token-level labels from document-level labels (weak supervision).

A cue is a word or word prefix that is far more frequent in toxic documents, with statistical
significance. Its occurrences in toxic documents are tagged toxic, and all other tokens clean.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from larder.functions.expressions import alias_expressions
from larder.llm.arrays import count_prior_occurrences, run_starts, mix_hash64
from larder.llm.corpus import deterministic_sample, select_document_texts
from larder.llm.tasks import Batches, Columns, split_batches_by_size, map_batches
from larder.llm.token_features import Tokens
from larder.operators.joins import union_all
from larder.operators.parallelism import repartition_if_small
from larder.storage.scratch import materialize

PASSAGE_TOKENS = 12

# A cue must be at least this many times as likely in a toxic document as in a clean one.
_MIN_LIFT = 10
# Approximate number of rare stems tested per document, used to allow one false positive overall.
_TESTS_PER_DOCUMENT = 8
# A stem is confounded with a cue that occurs in more than this fraction of its documents.
_MAX_OVERLAP = 0.75
# Maximum hard negatives (harmless words sharing a prefix with a cue) per clean document.
_MAX_HARD_NEGATIVES = 3


def _is_in(features: np.ndarray | pa.Array, values: Iterable[int]) -> np.ndarray:
    return np.asarray(pc.is_in(features, value_set=pa.array(list(values), pa.int64())))


def _stems_by_text(tokens: Tokens) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct stems, plus the stem id and first token index per (stem, text) pair."""
    stems = pa.array(tokens.stems.ravel()).dictionary_encode()
    n_tokens = len(tokens.texts)
    stem_ids = stems.indices.to_numpy().astype(np.int64).reshape(tokens.stems.shape)
    stem_ids, positions = np.divmod(
        np.sort(stem_ids * n_tokens + np.arange(n_tokens), axis=None), n_tokens
    )
    first_indices = run_starts(stem_ids, tokens.texts[positions])
    return stems.dictionary, stem_ids[first_indices], positions[first_indices]


def _count_stems(batches: Batches) -> Columns:
    for batch in split_batches_by_size(batches, max_bytes=1 << 20):
        tokens = Tokens.of(batch["text"].to_pylist())
        stems, stem_ids, positions = _stems_by_text(tokens)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
            tokens.texts[positions]
        ]
        yield {
            "stem": stems,
            "toxic": np.bincount(stem_ids[is_toxic], minlength=len(stems)),
            "clean": np.bincount(stem_ids[~is_toxic], minlength=len(stems)),
        }


def _list_holders(batches: Batches, target_stems: list[int]) -> Columns:
    for batch in split_batches_by_size(batches):
        tokens = Tokens.of(batch["text"].to_pylist())
        stems, stem_ids, positions = _stems_by_text(tokens)
        is_target = _is_in(stems, target_stems)[stem_ids]
        yield {
            "stem": stems.take(stem_ids[is_target]),
            "root": tokens.roots[positions[is_target]],
            "doc_id": batch["doc_id"].take(tokens.texts[positions[is_target]]),
        }


def _log_likelihood_ratio(counts: Sequence[int], class_sizes: Sequence[int]) -> float:
    """Return the log-likelihood ratio against the null hypothesis of equal rates in all classes."""
    rate = sum(counts) / sum(class_sizes)
    return sum(
        count * log(count / (size * rate))
        for count, size in zip(counts, class_sizes)
        if count
    )


def _build_stem_bitsets(toxic_texts: DataFrame, stems: list[int]) -> tuple[dict, dict]:
    """Map each stem to a bitset of the sampled toxic documents containing it, and to its root."""
    schema = "stem bigint, root bigint, doc_id bigint"
    numbered_docs = toxic_texts.selectExpr(
        "doc_id", "row_number() OVER (ORDER BY doc_id) AS number"
    )
    bitset_chunks = (
        map_batches(toxic_texts, _list_holders, schema, stems)
        .join(broadcast(numbered_docs), "doc_id")
        .groupBy("stem", "root", expr("number - number % 63"))
        .agg(expr("bit_or(shiftleft(1L, number % 63))"))
    )
    bitsets, roots = defaultdict(int), {}
    for batch in bitset_chunks.toArrow().to_batches():
        for stem, root, shift, bits in zip(*batch.to_pydict().values()):
            bitsets[stem] |= bits << shift
            roots[stem] = root
    return bitsets, roots


def _find_cues(sample: DataFrame, max_cues: int) -> dict[int, int]:
    """Greedily select discriminative stems as cues, strongest first, and map each to its root.

    Toxic documents not yet covered by a cue carry the most weight. Documents shared with a
    confounding cue are ignored, which excludes ordinary words from heavily duplicated toxic texts.
    """
    n_toxic, n_clean = sample.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not n_toxic or not n_clean:
        return {}
    min_odds = _MIN_LIFT * n_toxic / n_clean
    candidates = (
        map_batches(sample, _count_stems, "stem bigint, toxic bigint, clean bigint")
        .groupBy("stem")
        .agg(*alias_expressions(toxic="sum(toxic)", clean="sum(clean)"))
        .where(f"toxic > 1 AND toxic >= {min_odds}D * clean")
        .orderBy(desc("toxic"), "stem")
        .take(max_cues)
    )
    candidates.sort(
        key=lambda row: -_log_likelihood_ratio(
            (row.toxic, row.clean), (n_toxic, n_clean)
        )
    )
    bitsets, roots = _build_stem_bitsets(
        sample.where("toxic"), [row.stem for row in candidates]
    )
    min_llr = log(_TESTS_PER_DOCUMENT * (n_toxic + n_clean))
    cues, covered_docs = {}, 0
    for stem, toxic_count, clean_count in candidates:
        stem_docs = bitsets[stem]
        overlap = max(
            (stem_docs & bitsets[cue] for cue in cues), key=int.bit_count, default=0
        )
        if overlap.bit_count() > _MAX_OVERLAP * toxic_count:
            stem_docs ^= overlap
        counts = (
            (stem_docs & ~covered_docs).bit_count(),
            (stem_docs & covered_docs).bit_count(),
            clean_count,
        )
        class_sizes = (
            n_toxic - covered_docs.bit_count(),
            covered_docs.bit_count(),
            n_clean,
        )
        if (
            stem_docs.bit_count() >= min_odds * clean_count
            and _log_likelihood_ratio(counts, class_sizes) >= min_llr
        ):
            cues[stem] = roots[stem]
            covered_docs |= bitsets[stem]
    return cues


def _sample_tokens_per_text(
    tokens: Tokens, is_eligible: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample eligible tokens with distinct roots from each text, using a per-text seed."""
    positions = np.flatnonzero(is_eligible)
    hashes = mix_hash64(seeds[tokens.texts[positions]] ^ tokens.roots[positions])
    positions = positions[np.unique(hashes, return_index=True)[1]]
    return positions[
        count_prior_occurrences(tokens.texts[positions]) < _MAX_HARD_NEGATIVES
    ]


def _tag_passages(batches: Batches, cues: dict[int, int]) -> Columns:
    """Tag the passages containing a cue or hard negative, plus one sampled passage per document."""
    for batch in split_batches_by_size(batches):
        texts = batch["text"].to_pylist()
        tokens = Tokens.of(texts)
        is_cue = (
            _is_in(tokens.stems.ravel(), cues).reshape(tokens.stems.shape).any(axis=0)
        )
        in_toxic_doc = batch["toxic"].to_numpy(zero_copy_only=False)[tokens.texts]
        tags = is_cue & in_toxic_doc
        seeds = mix_hash64(batch["doc_id"].to_numpy()).view(np.int64)
        hard_negatives = _sample_tokens_per_text(
            tokens, _is_in(tokens.roots, cues.values()) & ~in_toxic_doc, seeds
        )
        passage_ids = (
            np.arange(len(tags)) - tokens.firsts[tokens.texts]
        ) // PASSAGE_TOKENS
        passage_counts = np.maximum(-(-np.diff(tokens.firsts) // PASSAGE_TOKENS), 1)
        sampled_ids = seeds % passage_counts
        boundaries = np.append(run_starts(tokens.texts, passage_ids), len(tags))
        target_tokens = np.append(
            np.flatnonzero(is_cue | (passage_ids == sampled_ids[tokens.texts])),
            hard_negatives,
        )
        selected = np.unique(np.searchsorted(boundaries, target_tokens, "right") - 1)
        spans = [
            slice(*bounds)
            for bounds in zip(boundaries[selected], boundaries[selected + 1])
        ]
        text_indices = tokens.texts[boundaries[selected]]
        yield {
            "doc_id": batch["doc_id"].take(text_indices),
            "passage": passage_ids[boundaries[selected]],
            "words": [
                [
                    texts[text_index][start:end]
                    for start, end in zip(tokens.starts[span], tokens.ends[span])
                ]
                for text_index, span in zip(text_indices, spans)
            ],
            "tags": [tags[span] for span in spans],
        }


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` documents per label, as ``doc_id``, ``text`` and ``toxic``.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, identical
    texts are deduplicated, and conflicting labels resolve to toxic.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *alias_expressions(toxic="bool_or(boolean(toxic))")
    )
    sampled_labels = union_all(
        deterministic_sample(doc_labels.where(class_filter), ["doc_id"], max_per_class)
        for class_filter in ("toxic", "NOT toxic")
    )
    labelled = select_document_texts(documents).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg(
        *alias_expressions(doc_id="min(doc_id)", toxic="bool_or(toxic)")
    )
    return repartition_if_small(materialize(deduplicated))


def label_tokens(sample: DataFrame, max_cues: int = 10_000) -> DataFrame:
    """Extract short tagged passages from the output of ``sample_labelled_documents``.

    The result has columns ``doc_id``, ``passage``, ``words`` and ``tags``. Only the ``max_cues``
    most frequent candidate cues are tested.
    """
    schema = "doc_id bigint, passage bigint, words array<string>, tags array<boolean>"
    return materialize(
        map_batches(sample, _tag_passages, schema, _find_cues(sample, max_cues))
    )
