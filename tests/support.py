"""Test helpers for building source tables and comparing results with reference SQL."""

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.plain_sql import build_statement
from larder.sources.catalog import (
    SCHEMAS,
    Sources,
    get_sequence_column,
    get_arrival_time_column,
)
from larder.storage.table import to_ddl


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples, using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_source_df(spark, source, rows):
    """Build a DataFrame with a source table's schema. Omitted columns are null."""
    return make_df(spark, to_ddl(SCHEMAS[source]), rows)


def make_sources(spark, **rows):
    """Build in-memory sources from the given rows. Unspecified tables are empty."""
    source_dfs = {
        name: make_source_df(spark, name, rows.get(name, [])) for name in SCHEMAS
    }
    return Sources(source_dfs.__getitem__)


def write_sources(folder, **rows):
    """Write the source tables as Parquet and return the folder. Unspecified tables are empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(to_ddl(columns), rows.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def run_sql(query, folder, as_of=None):
    """Run a DuckDB query on a source folder, optionally only on rows visible at ``as_of``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            view_sql = f"SELECT * FROM '{folder}/{name}.parquet'"
            if as_of and get_arrival_time_column(name):
                high_watermark = f"max({get_arrival_time_column(name)}) OVER (ORDER BY {get_sequence_column(name)})"
                view_sql += f" QUALIFY {high_watermark} <= TIMESTAMP '{as_of}'"
            connection.execute(f"CREATE VIEW {name} AS {view_sql}")
        return connection.sql(query).to_arrow_table()


def run_reference_query(name, folder, as_of=None):
    """Run the named reference SQL query and return its result as an Arrow table."""
    return run_sql(build_statement(name), folder, as_of)


def to_multiset(rows, *columns):
    """Convert a DataFrame or Arrow table to a multiset of row tuples."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return Counter(
        tuple(
            float(f"{cell:.10g}") if isinstance(cell, float) else cell for cell in row
        )
        for row in zip(*values)
    )


def assert_rows_equal(rows, expected):
    """Assert that the rows equal the expected tuples, ignoring order."""
    assert to_multiset(rows) == Counter(expected)


def assert_matches_arrow(rows, expected_table):
    """Assert that the rows match an Arrow table, comparing only that table's columns."""
    actual = to_multiset(rows, *expected_table.column_names)
    expected = to_multiset(expected_table)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def list_files(folder):
    """Return the paths of all files under a folder, recursively."""
    return {str(path) for path in Path(folder).rglob("*") if path.is_file()}


def executed_plan(rows):
    """Execute a DataFrame and return its final physical plan as text."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_exchange_row_counts(rows, kind):
    """Execute a DataFrame and return the row count of each ``Shuffle`` or ``Broadcast`` stage."""
    rows.collect()
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(rows._jdf.queryExecution(), "formatted")
    return [
        float(count)
        for count in re.findall(rf"{kind}QueryStage.*rowCount=([^)]+)", plan)
    ]


@contextmanager
def shuffles():
    """Yield a list that collects shuffle row counts for the Parquet writes inside the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        row_counts.extend(get_exchange_row_counts(writer._df, "Shuffle"))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield row_counts


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
