"""Tests for the CRF against exhaustive enumeration and for the tagger on held-out documents."""

import random
from itertools import product

import numpy as np
import pytest

from larder.llm import crf, jobs
from larder.llm.corpus import read_table
from larder.llm.toxicity import tag_documents, train_tagger


@pytest.mark.parametrize("length", [1, 2, 3, 6, 11])
def test_forward_backward_matches_exhaustive_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    transition_scores = rng.normal(0, 2, length) * rng.integers(0, 2, length)
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = np.pad(tag_sequences[:, 1:] * tag_sequences[:, :-1], [(0, 0), (1, 0)])
    weights = np.exp(tag_sequences @ scores + pairs @ transition_scores)
    posterior = crf.forward_backward(scores, transition_scores)
    assert posterior.inside == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.both_inside == pytest.approx(weights @ pairs / weights.sum())
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_stable_on_long_sequences_with_extreme_scores():
    scores = np.repeat([500.0, -500.0, 0.0], 100_000)
    marginals = crf.forward_backward(scores, np.full(len(scores), 8.0)).inside
    assert (
        marginals[[5, 150_000]] == pytest.approx([1, 0])
        and ((0 <= marginals) & (marginals <= 1)).all()
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    predictions = jobs.score_toxicity(spark, source_dir).where("held_out")
    labelled = predictions.join(read_table(spark, source_dir, "labels"), "doc_id")
    precision, recall = labelled.selectExpr(
        "sum(predicted * toxic) / sum(predicted)", "sum(predicted * toxic) / sum(toxic)"
    ).first()
    # Six of the 97 held-out documents labelled toxic contain no toxic words.
    assert precision >= 0.95 and recall >= 0.95 * 91 / 97
