"""Jobs that run the corpus operators with production settings on the tables in a source directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding) as ``<table>.parquet``. These jobs output hashes of texts and
token ids; the underlying operators return the full values.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.llm import mixing, neighbours, packing, secret_scan, simhash, toxicity
from larder.llm.corpus import read_table, select_document_texts
from larder.llm.exact_dedup import find_exact_duplicates
from larder.llm.sharding import assign_shards
from larder.llm.substring_dedup import MIN_WORDS, remove_repeats
from larder.llm.token_files import TokenStore
from larder.llm.tokenization import get_vocabulary_path
from larder.storage.scratch import materialize, create_session_folder

STORAGE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"

# Predicate for the 20% holdout split, whose labels are excluded from training.
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def mix_sources(
    spark: SparkSession, source_dir: str, exponent: float = 0.5
) -> DataFrame:
    """Interleave all documents so that every window of the mix tracks the target source shares."""
    documents = read_table(spark, source_dir)
    return mixing.interleave(
        documents, mixing.compute_tempered_weights(documents, exponent)
    )


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a toxic span tagger on 80% of the labels and score every document."""
    documents = read_table(spark, source_dir)
    labels = read_table(spark, source_dir, "labels")
    tagger = toxicity.train_tagger(documents, labels.where(f"NOT ({HELD_OUT})"))
    return toxicity.tag_documents(documents, tagger).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}) AS predicted",
        "spans",
    )


def store_token_ids(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to random-access token files, then read them back and checksum them."""
    store = TokenStore(spark, store_dir or create_session_folder(spark, "tokens").path)
    store.write(
        read_table(spark, source_dir),
        get_vocabulary_path(STORAGE_VOCABULARY, tokenizer_dir),
    )
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def remove_repeated_passages(
    spark: SparkSession, source_dir: str, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and hash the remaining words."""
    normalised_text_expr = (
        r"trim(regexp_replace(text, r'[ \x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    )
    return remove_repeats(read_table(spark, source_dir), min_words).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalised_text_expr}, 256) AS kept_sha256",
        "repeats",
    )


def group_near_duplicates(
    spark: SparkSession, source_dir: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.find_near_duplicates(
        read_table(spark, source_dir), max_distance=max_distance
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def pack_sequences(
    spark: SparkSession,
    source_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences by best fit, splitting only those over ``capacity``."""
    vocabulary_path = get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        read_table(spark, source_dir), vocabulary_path, capacity
    )
    checksummed_chunks = chunks.selectExpr(
        "* EXCEPT (token_ids)", "crc32(token_ids) AS ids_crc32"
    )
    return packing.pack_chunks(checksummed_chunks, capacity)


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect credentials and classify them by how widely they occur.

    Each source is treated as an owner and each document as a repository.
    """

    def format_spans(findings_expr: str) -> str:
        spans_expr = f"transform({findings_expr}, it -> concat_ws(':', it.kind, it.start, it.end))"
        return f"array_join({spans_expr}, ',')"

    known_findings_expr = f"filter(findings, it -> it.kind <> '{secret_scan.OPAQUE}')"
    count_exprs = (
        f"bigint(size(filter(findings, it -> it.kind = '{kind}'))) AS n_{kind}"
        for kind in secret_scan.SECRET_PATTERNS
    )
    return secret_scan.find_secrets(read_table(spark, source_dir)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans(known_findings_expr)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        "bigint(size(filter(findings, it -> it.verdict = 'live'))) AS n_live",
        "findings",
    )


def search_embeddings(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return neighbours.find_nearest_neighbours(embeddings, "vec_id % 50 = 0", k)


def group_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return, for each document, the retained copy and the size of its exact-duplicate group."""
    documents = read_table(spark, source_dir)
    digests = select_document_texts(documents).selectExpr(
        "doc_id", "sha2(text, 256) AS text_sha256"
    )
    return find_exact_duplicates(documents).join(digests, "doc_id")


def shard_documents(
    spark: SparkSession, source_dir: str, num_shards: int = 40
) -> DataFrame:
    """Shard all documents so row counts differ by at most one and identical texts are adjacent."""
    document_stats = materialize(
        select_document_texts(read_table(spark, source_dir)).selectExpr(
            "doc_id",
            "octet_length(text) + 16L AS size",
            "crc32(binary(text)) AS text_crc32",
            "xxhash64(text) AS text_hash",
        )
    )
    return document_stats.join(
        assign_shards(document_stats, num_shards, key="text_hash"), "doc_id"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
