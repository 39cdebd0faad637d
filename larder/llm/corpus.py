"""Input handling shared by all corpus operators.

Documents are keyed by ``doc_id``. Rows with a null key are dropped, and rows with the same key are
deduplicated by keeping the one that sorts last. Null text is treated as an empty string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, pmod, struct, xxhash64

from larder.operators.joins import MAX_BROADCAST_KEYS, exclude_ids
from larder.operators.parallelism import repartition_if_small
from larder.storage.scratch import materialize, materialize_with_metrics


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order: Sequence[str] = ()
) -> DataFrame:
    """Keep the row that sorts last by ``order`` (default: all columns) for each non-null ``key``.

    Apart from the key column, only rows with duplicate keys are shuffled, unless the count of
    duplicate keys exceeds the broadcast limit.
    """

    def select_max_per_key(df: DataFrame) -> DataFrame:
        max_row = max_by(struct("*"), struct(*(order or ["*"])))
        return df.groupBy(key).agg(max_row.alias("row")).select("row.*")

    rows = rows.where(col(key).isNotNull())
    duplicate_keys_df = rows.groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys_df.isEmpty():
        return rows
    duplicate_keys_df, metrics = materialize_with_metrics(
        duplicate_keys_df, keys="count(*)"
    )
    if metrics["keys"] > MAX_BROADCAST_KEYS:
        return select_max_per_key(rows)
    unique_df, duplicates_df = (
        rows.join(
            broadcast(duplicate_keys_df), rows[key] == duplicate_keys_df[key], how
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(select_max_per_key(duplicates_df))


def select_document_texts(documents_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and ``extra_exprs``."""
    texts_df = documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *extra_exprs
    )
    return repartition_if_small(deduplicate_by_key(texts_df))


def deduplicate_documents(documents_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the full rows whose text ``select_document_texts`` picks."""
    order_cols = [
        name
        for name in ("text", "source", "lang", "n_chars")
        if name in documents_df.columns
    ]
    return deduplicate_by_key(documents_df, order=order_cols)


def exclude_documents(documents_df: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` isn't in ``unwanted``, with all columns.

    Texts are shuffled only if the count of excluded IDs exceeds the broadcast limit.
    """
    return exclude_ids(
        deduplicate_documents(documents_df),
        materialize(unwanted.select("doc_id")),
        "doc_id",
    )


def deterministic_sample(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Sample up to ``size`` rows reproducibly, by hashing their unique ``key``."""
    bucket = pmod(xxhash64(*key), lit(max(rows.count(), 1)))
    return rows.where(bucket < 2 * size + 32).orderBy(bucket, *key).limit(size)
