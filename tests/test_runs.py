"""Test incremental warehouse loads and crash recovery on the large-table code paths."""

import pytest
from larder.defaults import AS_OF, FIRST_RUN, PREVIOUS_RUN
from larder.plans.jobs import warehouse_end_to_end
from larder.plans.runs import run_warehouse
from larder.sources.catalog import Sources
from larder.star.tables import STAR_TABLES
from larder.storage import table
from larder.storage.files import AtomicPointer
from larder.storage.warehouse import Warehouse
from tests.support import assert_matches_arrow, run_reference_query, list_files


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a run."""


def inject_crash_before(patch, *pointer_names):
    original_move = AtomicPointer.move

    def move_or_crash(pointer, *args):
        if pointer._name in pointer_names:
            raise SimulatedCrash
        original_move(pointer, *args)

    patch.setattr(AtomicPointer, "move", move_or_crash)


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    sources = Sources.from_folder(spark, odd_dir)
    crash_points = [
        ("cursors/staging/order_docs", "staging/bonus_outbox/_pointer"),
        ("star/dim_orders_waiting/_pointer", "star/dim_products/_pointer"),
        ("cursors/marts/settlement_report",),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, "SMALL_TABLE_BYTES", 0)
        run_warehouse(Warehouse(spark, root), sources.seen_at(FIRST_RUN), AS_OF)
        for pointer_names in crash_points:
            with patch.context() as crash_patch, pytest.raises(SimulatedCrash):
                inject_crash_before(crash_patch, *pointer_names)
                run_warehouse(
                    Warehouse(spark, root), sources.seen_at(PREVIOUS_RUN), AS_OF
                )
        run_warehouse(Warehouse(spark, root), sources, AS_OF)
    return Warehouse(spark, root)


@pytest.mark.parametrize("spec", STAR_TABLES, ids=lambda spec: spec.short_name)
def test_incremental_loads_match_full_load(loaded, odd_dir, spec):
    assert_matches_arrow(
        loaded.read(spec), run_reference_query(spec.short_name, odd_dir)
    )


def test_rerun_without_new_data_returns_same_marts_and_writes_nothing(
    spark, loaded, odd_dir
):
    files_before = list_files(loaded.root)
    marts_df = warehouse_end_to_end(spark, odd_dir, loaded.root)
    assert_matches_arrow(marts_df, run_reference_query("warehouse_end_to_end", odd_dir))
    assert list_files(loaded.root) == files_before
