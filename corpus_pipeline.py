"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory. All but
the last filter ``docs`` and pass every column through unchanged, regardless of its name. Every
stage treats null text as empty, drops rows with a null ``doc_id``, deduplicates by ``doc_id``, and
returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, struct

from larder.llm import mixing, packing, toxicity
from larder.llm.corpus import read_table, deduplicate_documents, exclude_documents
from larder.llm.exact_dedup import find_exact_duplicates
from larder.llm.jobs import HELD_OUT, PACKING_VOCABULARY
from larder.llm.simhash import find_near_duplicates
from larder.llm.tokenization import get_vocabulary_path
from larder.storage.scratch import scratch_scope, create_session_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep all if there are no toxic training labels."""
    labels = read_table(spark, sf_dir, "labels").where(f"NOT ({HELD_OUT})")
    tagger = toxicity.train_tagger(read_table(spark, sf_dir), labels)
    return toxicity.get_non_toxic_documents(docs, tagger)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest ``doc_id``."""
    return exclude_documents(docs, find_exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each SimHash cluster."""
    clusters = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return exclude_documents(docs, clusters.where("doc_id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample oversized sources to their target shares and return rows in interleaved order."""
    unique_docs = deduplicate_documents(docs)
    mix = mixing.interleave(
        unique_docs, mixing.compute_tempered_weights(unique_docs)
    ).where("selected")
    selected_docs = unique_docs.select("doc_id", struct("*").alias("document")).join(
        mix, "doc_id"
    )
    return selected_docs.orderBy("slot", "doc_id").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = packing.tokenize_and_chunk(docs, get_vocabulary_path(PACKING_VOCABULARY))
    return packing.pack_chunks(chunks).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Results are written under ``output_dir``, which defaults to a shared, session-scoped directory.
    """
    output_dir = output_dir or create_session_folder(spark, "corpus").path
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
