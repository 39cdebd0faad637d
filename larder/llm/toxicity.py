"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF).

The CRF is trained on passages of tagged tokens, either annotated manually or derived from
document labels by ``token_labels``. At inference, each text is treated as one sequence, whose
forward-backward marginals give the toxic span offsets and the document score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from larder.llm import crf
from larder.llm.corpus import (
    deterministic_sample,
    select_document_texts,
    deduplicate_documents,
)
from larder.llm.tasks import split_batches_by_size, distribute_package
from larder.llm.token_features import Tokens
from larder.llm.token_labels import label_tokens, sample_labelled_documents
from larder.operators.parallelism import repartition_if_small
from larder.storage.scratch import scratch_scope

THRESHOLD = 0.5

# Number of feature hashing buckets, which bounds the model size.
_HASH_BUCKETS = 1 << 22

_TOLERANCES = np.arange(0.5, 10, 0.25)

_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, score: double>>"
)


class Tagger(NamedTuple):
    """Fitted CRF weights and the effective toxic token count at which a document scores 0.5."""

    field: crf.CrfWeights
    tolerance: float = _TOLERANCES[0]


def fit_tagger(passages: DataFrame, max_passages: int = 16_000) -> Tagger:
    """Fit the CRF to the ``words`` and ``tags`` of up to ``max_passages`` short passages.

    Passages must be unique by ``doc_id`` and ``passage``. If there are no toxic tags, the model
    scores nothing as toxic.
    """
    sample = deterministic_sample(
        passages, ["doc_id", "passage"], max_passages
    ).toArrow()
    words = sample["words"].combine_chunks()
    tags = sample["tags"].combine_chunks()
    tokens = Tokens.of(words.flatten().to_pylist())
    continues_passage = (
        np.diff(words.value_parent_indices().to_numpy()[tokens.texts], prepend=-1) == 0
    )
    is_toxic = tags.flatten().to_numpy(zero_copy_only=False)[tokens.texts]
    return Tagger(
        crf.fit(tokens.features & (_HASH_BUCKETS - 1), continues_passage, is_toxic)
    )


@scratch_scope()
def train_tagger(
    documents: DataFrame, labels: DataFrame, max_per_class: int = 20_000
) -> Tagger:
    """Train a tagger on the ``toxic`` labels of up to ``max_per_class`` documents per class.

    Annotators may label a document clean despite an isolated insult, so the tolerance is tuned to
    the smallest value that minimizes classification errors against their labels.
    """
    sample = sample_labelled_documents(documents, labels, max_per_class)
    tagger = fit_tagger(label_tokens(sample))
    scored = (
        tag_documents(sample, tagger)
        .join(sample, "doc_id")
        .select("score", "toxic")
        .toArrow()
    )
    scores, is_toxic = (np.asarray(column)[:, None] for column in scored.columns)
    errors = ((scores >= _score(_TOLERANCES, tagger.tolerance)) != is_toxic).sum(axis=0)
    return tagger._replace(tolerance=_TOLERANCES[errors.argmin()])


def _score(toxic_counts: np.ndarray, tolerance: float) -> np.ndarray:
    return toxic_counts / (toxic_counts + tolerance)


def _extract_toxic_spans(tokens: Tokens, marginals: np.ndarray) -> pa.ListArray:
    """Return each text's spans of consecutive tokens with marginals of at least ``THRESHOLD``."""
    toxic_indices = np.flatnonzero(marginals >= THRESHOLD)
    is_boundary = np.ones(len(toxic_indices) + 1, bool)
    is_boundary[1:-1] = (np.diff(toxic_indices) > 1) | (
        np.diff(tokens.texts[toxic_indices]) > 0
    )
    first_tokens = toxic_indices[is_boundary[:-1]]
    last_tokens = toxic_indices[is_boundary[1:]]
    span_scores = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_boundary[:-1])
    )
    fields = [tokens.starts[first_tokens], tokens.ends[last_tokens], span_scores]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
    return pa.ListArray.from_arrays(np.searchsorted(first_tokens, tokens.firsts), spans)


def _tag_texts(text_batches: Iterator[pa.Array], tagger: Tagger) -> Iterator[pa.Array]:
    model = tagger.field
    weights = np.zeros(_HASH_BUCKETS, np.float32)
    weights[model.features] = model.values
    for batch in split_batches_by_size(
        pa.record_batch({"text": texts}) for texts in text_batches
    ):
        tokens = Tokens.of(batch["text"].to_pylist())
        scores = (
            weights[tokens.features & (_HASH_BUCKETS - 1)].sum(axis=0, dtype=float)
            + model.bias
        )
        marginals = crf.forward_backward(scores, model.coupling * tokens.follows).inside
        toxic_counts = np.bincount(tokens.texts, np.square(marginals), len(batch))
        predictions = [
            _score(toxic_counts, tagger.tolerance),
            _extract_toxic_spans(tokens, marginals),
        ]
        yield pa.StructArray.from_arrays(predictions, ["score", "spans"])


def _build_prediction_column(spark: SparkSession, tagger: Tagger) -> Column:
    """Build a struct column with the predicted ``score`` and ``spans`` for the ``text`` column."""
    distribute_package(spark)
    broadcast_tagger = spark.sparkContext.broadcast(tagger)

    @arrow_udf(_PREDICTION_SCHEMA)
    def tag(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _tag_texts(text_batches, broadcast_tagger.value)

    # Marked nondeterministic so selecting both fields, or filtering on one, doesn't rerun the UDF.
    return tag.asNondeterministic()(coalesce("text", lit("")))


def tag_documents(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each document's ``score`` (0 to 1) and toxic ``spans`` (code points, end exclusive).

    Predictions use only the text. The score increases with the sum of squared marginals, which
    estimates the toxic token count without letting low probabilities accumulate in long texts.
    Null texts and texts without tokens score 0, and empty input returns no rows. Rows with a null
    ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    prediction = _build_prediction_column(documents.sparkSession, tagger).alias(
        "judged"
    )
    return (
        select_document_texts(documents)
        .select("doc_id", prediction)
        .select("doc_id", "judged.*")
    )


def get_non_toxic_documents(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return the documents scoring below ``THRESHOLD``, keeping all columns without a join."""
    score = _build_prediction_column(documents.sparkSession, tagger)["score"]
    return repartition_if_small(deduplicate_documents(documents)).where(
        score < THRESHOLD
    )
