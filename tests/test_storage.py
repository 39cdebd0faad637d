"""Test tables, merges, cursors and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest

from larder.operators import joins
from larder.operators.merge import (
    insert_missing,
    incoming_is_later,
    restate,
    upsert,
    within,
)
from larder.star.parents import update_pending_rows, build_pending_spec
from larder.storage.cursors import LAST_ID, LAST_TIME
from larder.storage.files import AtomicPointer, find_next_free_number
from larder.storage.scratch import materialize, new_scratch_path, scratch_scope
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse
from tests.made_up import at
from tests.support import (
    assert_rows_equal,
    to_multiset,
    executed_plan,
    list_files,
    make_df,
)

SAMPLE_TABLE_SPEC = TableSpec(
    "layer/things",
    {
        "id": "bigint",
        "name": "string",
        "colour": "string",
        "seq": "bigint",
        "shelf": "int",
    },
    key=("name",),
    partition_by=("shelf",),
    surrogate=True,
    defaults={"shelf": "0"},
)


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(
        spark, "name string, colour string, seq bigint, shelf int", rows
    )


@pytest.fixture(params=["small", "large"])
def table(request, warehouse, things):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    table = warehouse.table(SAMPLE_TABLE_SPEC)
    upsert(table, things(("cup", "red", 5, 1), ("pot", "blue", 5, 2)))
    return table


def read_without_id(table):
    return table.read().drop("id")


def test_upsert_overwrites_with_nulls_moves_rows_across_partitions_and_preserves_ids(
    table, things
):
    ids_before = to_multiset(table.read(), "name", "id")
    assert (
        upsert(
            table, things(("cup", None, 6, 2), ("pot", "blue", 5, 2), ("jar", "", 1, 1))
        )
        == 2
    )
    assert_rows_equal(
        read_without_id(table),
        [("cup", None, 6, 2), ("pot", "blue", 5, 2), ("jar", "", 1, 1)],
    )
    assert_rows_equal(read_without_id(table).where("shelf = 1"), [("jar", "", 1, 1)])
    (new_row,) = to_multiset(table.read(), "name", "id") - ids_before
    assert new_row[0] == "jar" and new_row[1] > max(
        surrogate_key for _, surrogate_key in ids_before
    )


def test_upsert_respects_update_condition_and_preserved_columns(table, things):
    batch_df = things(("cup", "green", 4, 1), ("pot", "green", 6, 2))
    upsert(table, batch_df, when=incoming_is_later("seq"), keep=["colour"])
    assert_rows_equal(
        read_without_id(table), [("cup", "red", 5, 1), ("pot", "blue", 6, 2)]
    )


def test_insert_missing_skips_existing_keys_and_fills_defaults(table, things):
    batch_df = things(("cup", "green", 9, 9), ("jar", "green", 9, 9)).drop("shelf")
    assert (insert_missing(table, batch_df), insert_missing(table, batch_df)) == (1, 0)
    assert_rows_equal(
        read_without_id(table),
        [("cup", "red", 5, 1), ("pot", "blue", 5, 2), ("jar", "green", 9, 0)],
    )
    assert table.version() == 2


def test_restate_deletes_only_within_scope_and_can_reinsert_deleted_key(
    spark, table, things
):
    partition_scope = within(make_df(spark, "shelf int", [(1,)]))
    restate(table, things(("jar", "red", 1, 1)), partition_scope)
    assert_rows_equal(
        read_without_id(table), [("jar", "red", 1, 1), ("pot", "blue", 5, 2)]
    )
    restate(table, things(("cup", "red", 5, 1)), partition_scope)
    assert_rows_equal(
        read_without_id(table), [("cup", "red", 5, 1), ("pot", "blue", 5, 2)]
    )


def test_failed_merge_leaves_table_unchanged(spark, warehouse, table, things):
    rows_before = to_multiset(table.read())
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS name",
        "if(id = 3, raise_error('disk full'), 'red') AS colour",
        "9 AS seq",
    )
    with pytest.raises(Exception, match="disk full"):
        upsert(table, failing_df)
    reopened = Warehouse(spark, warehouse.root).table(SAMPLE_TABLE_SPEC)
    assert to_multiset(reopened.read()) == rows_before
    assert upsert(reopened, things(("jar", "red", 1, 1))) == 1
    assert table.read().count() == 3


def test_updates_rewrite_only_affected_partitions_and_reads_need_no_join(
    spark, table, things
):
    snapshot_df = table.read()
    upsert(table, things(("jar", "red", 1, 1)))
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    for seq in (6, 7):
        upsert(table, things(("cup", "green", seq, 1)))
    expected_rows = [
        ("cup", "green", 7, 1),
        ("jar", "red", 1, 1),
        ("pot", "blue", 5, 2),
    ]
    assert_rows_equal(read_without_id(table), expected_rows)
    assert "Join" not in executed_plan(table.read())
    assert_rows_equal(
        spark.read.parquet(*table.read().inputFiles()).select("seq"), [(7,), (1,), (5,)]
    )
    assert [folder[-7:] for folder in table.superseded()] == ["shelf=1", "shelf=1"]
    assert_rows_equal(snapshot_df.select("colour"), [("red",), ("blue",)])


def test_merge_records_old_and_new_values_of_changed_rows(warehouse, table, things):
    affected_partitions = warehouse.table(
        TableSpec("layer/shelves", {"shelf": "int"}, key=("shelf",))
    )
    upsert(table, things(("jar", "red", 1, 3), ("mug", "red", 1, 3)))
    version = table.version()
    batch_df = things(
        ("jar", "red", 2, None), ("pot", "blue", 5, 2), ("pan", "red", 1, 4)
    )
    upsert(table, batch_df, touched=affected_partitions)
    assert_rows_equal(affected_partitions.read(), [(3,), (None,), (4,)])
    assert_rows_equal(table.changed_since(version).select("name"), [("jar",), ("pan",)])
    upsert(table, things(("jar", "red", 3, 3)))
    assert_rows_equal(
        read_without_id(table).where("name = 'jar'"), [("jar", "red", 3, 3)]
    )


def test_pending_rows_are_removed_only_once_stored_without_rewriting_others(
    spark, warehouse
):
    def make_resolved_df(*rows):
        return make_df(spark, "name string, missing_parent string", rows)

    def fail():
        raise OSError("stopped")

    pending_table = warehouse.table(
        build_pending_spec(SAMPLE_TABLE_SPEC, {"name": "string"}, "name")
    )
    update_pending_rows(
        pending_table, make_resolved_df(("cup", "shelf")), once=lambda: None
    )
    files_before = pending_table.read().inputFiles()
    update_pending_rows(
        pending_table,
        make_resolved_df(("cup", "shelf"), ("pot", "shelf")),
        once=lambda: None,
    )
    with pytest.raises(OSError, match="stopped"):
        update_pending_rows(
            pending_table, make_resolved_df(("cup", "shelf"), ("pot", None)), once=fail
        )
    assert pending_table.read().count() == 2
    update_pending_rows(
        pending_table,
        make_resolved_df(("cup", "shelf"), ("pot", None)),
        once=lambda: None,
    )
    assert pending_table.read().inputFiles() == files_before


@pytest.mark.parametrize(("limit", "names"), [(1, {"cup"}), (0, {"cup", "mug"})])
def test_large_table_read_prunes_partitions_and_broadcasts_keys_only_within_limit(
    warehouse, things, as_if_large, monkeypatch, limit, names
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    table = warehouse.table(replace(SAMPLE_TABLE_SPEC, fixed_partitions=True))
    upsert(table, things(("cup", "", 1, 1), ("mug", "", 1, 1), ("pot", "", 1, 2)))
    candidates_df = table.read_near(things(("cup", "", 2, 1)))
    plan = executed_plan(candidates_df)
    assert {row.name for row in candidates_df.collect()} == names
    assert ("BroadcastHashJoin" in plan) == bool(
        limit
    ) and "hashpartitioning" not in plan


def test_table_rejects_conflicting_spec(spark, warehouse):
    warehouse.table(SAMPLE_TABLE_SPEC).create()
    reopened = Warehouse(spark, warehouse.root)
    assert [table.spec for table in reopened.stored_tables()] == [SAMPLE_TABLE_SPEC]
    with pytest.raises(ValueError, match="another declaration"):
        Warehouse(spark, warehouse.root).table(
            replace(SAMPLE_TABLE_SPEC, key=("colour",))
        ).create()


def test_second_write_to_same_pointer_version_fails(warehouse):
    first_writer, second_writer = (
        AtomicPointer(warehouse.folder, "pointer") for _ in range(2)
    )
    first_writer.move({"by": "one"}, 1)
    with pytest.raises(FileExistsError):
        second_writer.move({"by": "other"}, 1)
    assert second_writer.get() == {"by": "one"}


@pytest.mark.parametrize("taken", range(20))
def test_find_next_free_number_returns_first_unused_number(taken):
    assert {
        find_next_free_number(start, lambda n: n <= taken) for start in range(taken + 1)
    } == {taken + 1}


def test_cursor_advances_only_on_commit_and_preserves_ties_and_microseconds(
    spark, warehouse
):
    earlier_ts = at("2022-03-13 02:30:00.000001")
    later_ts = at("2022-03-13 02:30:00.000002")
    source_df = make_df(
        spark,
        "n bigint, time timestamp_ntz",
        [(1, earlier_ts), (2, earlier_ts), (3, later_ts)],
    )

    def read_increment():
        return Warehouse(spark, warehouse.root).cursors.increment(
            "job", source_df, "time", size=1
        )

    assert read_increment().rows.count() == read_increment().rows.count() == 2
    read_increment().commit(**{LAST_ID: 2})
    assert_rows_equal(read_increment().rows, [(3, later_ts)])
    read_increment().commit()
    files_before = list_files(warehouse.root)
    assert read_increment().is_empty
    read_increment().commit()
    assert warehouse.cursors.get("job") == {LAST_TIME: later_ts, LAST_ID: 2}
    assert list_files(warehouse.root) == files_before


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope():
        inner_paths = get_input_paths(materialize(spark.range(3)))
        assert inner_paths and all(path.exists() for path in inner_paths)
    assert all(path.exists() for path in outer_paths) and not any(
        path.exists() for path in inner_paths
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    spark_stub = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(spark_stub, "scratch").startswith(
        "hdfs:///shared/larder-scratch-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "scratch")


def test_small_merge_into_large_table_has_bounded_io(spark, warehouse, as_if_large):
    def make_batch_df(start, end, seq):
        padding_expr = " || ".join(
            f"sha2(string(id * {factor} + {seq}), 512)" for factor in (3, 5, 7)
        )
        return spark.range(start, end).selectExpr(
            "string(id) AS name",
            f"{padding_expr} AS colour",
            f"{seq} AS seq",
            "id DIV 2500 AS shelf",
        )

    def measure_upsert(batch_df):
        io_stats = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        io_stats.reset()
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := uuid4().hex
        )
        try:
            upsert(warehouse.table(SAMPLE_TABLE_SPEC), batch_df)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        return (
            len(job_ids),
            io_stats.getLong("bytesRead"),
            io_stats.getLong("bytesWritten"),
        )

    *_, table_bytes = measure_upsert(make_batch_df(0, 100_000, 1))
    job_count, bytes_read, bytes_written = measure_upsert(
        make_batch_df(99_990, 100_010, 2)
    )
    assert (
        0 < job_count <= 15
        and bytes_read < table_bytes / 8
        and bytes_written < table_bytes / 25
    )
