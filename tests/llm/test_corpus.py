"""Tests for document deduplication with few or many duplicate ids."""

import re

import pytest

from larder.llm import corpus
from tests.support import assert_rows_equal, executed_plan, make_df

SCHEMA = "text string, doc_id bigint, count string, row string"
ROWS = [
    ("a", 1),
    ("b", 2),
    ("c", 2, "kept"),
    (None, 2),
    (None, 3),
    (None, 3),
    ("d", None),
]


@pytest.mark.parametrize("most_keys", [1, 2])
def test_deduplication_keeps_max_row_per_id(spark, monkeypatch, most_keys):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", most_keys)
    documents = make_df(spark, SCHEMA, ROWS)
    deduplicated = corpus.deduplicate_documents(documents)
    assert deduplicated.columns == documents.columns
    assert_rows_equal(
        deduplicated,
        [("a", 1, None, None), ("c", 2, "kept", None), (None, 3, None, None)],
    )
    assert ("Broadcast" in executed_plan(deduplicated)) == (most_keys == 2)


def test_deduplication_shuffles_only_rows_with_duplicate_ids(spark, as_if_large):
    plan = executed_plan(corpus.deduplicate_documents(make_df(spark, SCHEMA, ROWS)))
    operators = re.findall("Union|LeftAnti|LeftSemi|Exchange hashpartitioning", plan)
    assert operators == ["Union", "LeftAnti", "Exchange hashpartitioning", "LeftSemi"]
