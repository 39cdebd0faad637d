"""Test staging across batches and runs, and the data quality checks that can fail a load."""

import json

import pytest

from larder.defaults import PREVIOUS_RUN
from larder.history import jobs as history
from larder.operators.constraints import ConstraintError
from larder.plans.increments import CURSOR_TABLE
from larder.plans.jobs import advance_cursors
from larder.quality import checks
from larder.quality import jobs as quality
from larder.sources.catalog import SCHEMAS
from larder.storage.cursors import Cursors
from tests.made_up import at, restaurant
from tests.support import (
    assert_matches_arrow,
    to_multiset,
    run_reference_query,
    list_files,
    run_sql,
    write_sources,
)


@pytest.fixture(scope="module")
def earlier_dir(odd_dir, tmp_path_factory):
    source_rows = {
        name: run_sql(f"FROM {name}", odd_dir, PREVIOUS_RUN).to_pylist()
        for name in SCHEMAS
    }
    source_rows["bonus_users"] = [
        row for row in source_rows["bonus_users"] if row["id"] < 3
    ]
    return write_sources(tmp_path_factory.mktemp("earlier"), **source_rows)


@pytest.mark.parametrize(
    "job",
    [
        history.assign_surrogate_keys,
        history.upsert_selected_columns,
        history.dim_restaurants_history,
    ],
)
def test_incremental_runs_with_unsaved_cursor_match_full_load(
    spark, warehouse, earlier_dir, odd_dir, monkeypatch, job
):
    initial_df = job(spark, earlier_dir, warehouse.root)
    with monkeypatch.context() as patch:
        patch.setattr(Cursors, "save", lambda *_, **__: None)
        job(spark, odd_dir, warehouse.root)
    final_df = job(spark, odd_dir, warehouse.root)
    assert_matches_arrow(final_df, run_reference_query(job.__name__, odd_dir))
    if "object_id" in final_df.columns:
        assert to_multiset(initial_df, "object_id", "id") <= to_multiset(
            final_df, "object_id", "id"
        )
    files_before = list_files(warehouse.root)
    job(spark, odd_dir, warehouse.root)
    assert list_files(warehouse.root) == files_before


def test_validated_rows_are_stored_once_as_passing_or_failing(
    spark, warehouse, odd_dir
):
    violations_df = quality.check_row_constraints(spark, odd_dir, warehouse.root)
    passing, failing = (
        to_multiset(warehouse.read(build_spec("restaurant_docs")), "load_seq")
        for build_spec in (checks.passing_rows, checks.failing_rows)
    )
    assert set(failing) == set(
        to_multiset(violations_df.where("source = 'restaurant_docs'"), "row_id")
    )
    versions = run_sql("SELECT DISTINCT load_seq FROM restaurant_docs", odd_dir)
    assert passing + failing == to_multiset(versions)


@pytest.mark.parametrize(
    "check",
    [
        quality.check_row_constraints,
        quality.check_unique_keys,
        quality.check_foreign_keys,
    ],
)
def test_strict_check_raises_only_on_violations(spark, odd_dir, empty_dir, check):
    assert check(spark, empty_dir, strict=True).isEmpty()
    with pytest.raises(ConstraintError):
        check(spark, odd_dir, strict=True)
