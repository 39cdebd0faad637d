"""Brute-force reference implementations and output checks for the corpus jobs."""

import math
import re
import struct
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, combinations
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from larder.llm import jobs
from larder.llm.tokenization import get_vocabulary_path


def read_rows(source_dir, table):
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def read_texts(source_dir):
    """Return document texts keyed by id, in ascending id order."""
    rows = (
        row for row in read_rows(source_dir, "documents") if row["doc_id"] is not None
    )
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


def index_by_id(rows, *columns):
    by_id = {row["doc_id"]: tuple(row[name] for name in columns) for row in rows}
    assert len(by_id) == len(rows)
    return by_id


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def token_ids_crc32(ids):
    return crc32(struct.pack(f"<{len(ids)}I", *ids))


def tokenize_texts(texts, vocabulary):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def find_repeated_word_positions(texts, window_size):
    """Return each document's word positions that are covered by a previously seen window."""
    seen, repeated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, repeated[doc_id] = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                repeated[doc_id].update(range(start, start + window_size))
            seen.add(window)
    return repeated


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def components(fingerprints, max_distance):
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance:
            if groups[left] is not groups[right]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def check_schedule(rows):
    """Assert that slots are contiguous, deadlines are met and share drift stays under one block."""
    blocks = {row["slot"]: row for row in rows if row["selected"]}
    assert sorted(blocks) == list(range(len(blocks)))
    shares = {row["source"]: row["target_share"] for row in rows if row["target_share"]}
    scheduled = Counter()
    for slot, row in sorted(blocks.items()):
        assert row["release"] <= slot < row["deadline"]
        scheduled[row["source"]] += 1
        assert all(
            abs(scheduled[name] - (slot + 1) * share) < 1
            for name, share in shares.items()
        )


def check_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity. Return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def check_mix_sources(rows, source_dir):
    assert index_by_id(rows).keys() == read_texts(source_dir).keys()
    assert sum(row["selected"] for row in rows) >= 0.8 * len(rows)
    check_schedule(rows)


def check_score_toxicity(rows, source_dir):
    texts = read_texts(source_dir)
    assert index_by_id(rows, "held_out") == {
        key: (crc32(str(key).encode()) % 5 == 0,) for key in texts
    }
    for row in rows:
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.5)
        assert texts[row["doc_id"]].strip() or row["score"] == 0


def check_store_token_ids(rows, source_dir):
    encoded = tokenize_texts(read_texts(source_dir), jobs.STORAGE_VOCABULARY)
    starts = accumulate(map(len, encoded.values()), initial=0)
    assert index_by_id(rows, "start", "n_tokens", "ids_crc32") == {
        doc_id: (start, len(ids), token_ids_crc32(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    }


def check_remove_repeated_passages(rows, source_dir):
    texts, expected = read_texts(source_dir), {}
    for doc_id, repeated in find_repeated_word_positions(texts, 20).items():
        words = split_words(texts[doc_id])
        retained_words = (
            word for position, word in enumerate(words) if position not in repeated
        )
        expected[doc_id] = (
            len(words),
            len(repeated),
            sha256_hex(" ".join(retained_words)),
        )
    assert index_by_id(rows, "n_words", "n_removed", "kept_sha256") == expected


def check_group_near_duplicates(rows, source_dir):
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in read_texts(source_dir).items()
    }
    assert index_by_id(rows, "fingerprint", "component_id") == {
        doc_id: (f"{fingerprints[doc_id]:016x}", min_id)
        for doc_id, min_id in components(fingerprints, 2).items()
    }


def check_packed_chunks(rows, texts):
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert sorted(tuple(row[name] for name in columns) for row in rows) == [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            token_ids_crc32(ids[start : start + 2048]),
        )
        for doc_id, ids in sorted(
            tokenize_texts(texts, jobs.PACKING_VOCABULARY).items()
        )
        for start in range(0, len(ids), 2048)
    ]
    min_sequences = sum(row["length"] for row in rows) / 2048
    assert check_sequences(rows, 2048) <= math.ceil(1.03 * min_sequences)


def check_pack_sequences(rows, source_dir):
    check_packed_chunks(rows, read_texts(source_dir))


def check_scan_secrets(rows, source_dir):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = {}
    actual_spans = index_by_id(rows, "spans")
    for doc_id, text in read_texts(source_dir).items():
        matches = sorted(
            (match.start(), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        expected_spans = [span for _, span in matches]
        counts = (
            sum(span.startswith(kind) for span in expected_spans) for kind in rules
        )
        expected[doc_id] = (*counts, sha256_hex(",".join(expected_spans)))
        assert set(expected_spans) <= set(actual_spans[doc_id][0].split(","))
    assert index_by_id(rows, "n_assign", "n_access", "n_hex", "base_sha256") == expected


def check_search_embeddings(rows, source_dir):
    vectors = {
        row["vec_id"]: vector
        for row in read_rows(source_dir, "embeddings")
        if row["vec_id"] is not None and any(vector := row["embedding"] or [])
        if all(value is not None and math.isfinite(value) for value in vector)
    }
    dim_counts = Counter(map(len, vectors.values()))
    vectors = {
        key: v
        for key, v in vectors.items()
        if len(v) == max(dim_counts, key=dim_counts.get)
    }

    def cosine(left_id, right_id):
        norms = math.hypot(*vectors[left_id]) * math.hypot(*vectors[right_id])
        return math.sumprod(vectors[left_id], vectors[right_id]) / norms

    neighbours = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        neighbours[row["query_id"]].append(row["vec_id"])
        assert row["rank"] == len(neighbours[row["query_id"]])
        assert row["score"] == pytest.approx(
            cosine(row["query_id"], row["vec_id"]), abs=1e-14
        )
    assert set(neighbours) == {key for key in vectors if key % 50 == 0}
    hits = 0
    for query, nearest in neighbours.items():
        ground_truth = sorted(
            vectors.keys() - {query}, key=lambda key: (-cosine(query, key), key)
        )
        assert len(nearest) == 5 and nearest == [
            key for key in ground_truth if key in nearest
        ]
        hits += len(set(nearest) & set(ground_truth[:5]))
    assert hits >= 0.9 * len(rows)


def check_group_exact_duplicates(rows, source_dir):
    groups = defaultdict(list)
    for doc_id, text in read_texts(source_dir).items():
        groups[text].append(doc_id)
    assert index_by_id(rows, "keep_id", "group_size", "kept", "text_sha256") == {
        doc_id: (max(ids), len(ids), doc_id == max(ids), sha256_hex(text))
        for text, ids in groups.items()
        for doc_id in ids
    }


def check_shard_documents(rows, source_dir):
    assert index_by_id(rows, "size", "text_crc32", "law", "grown_shard") == {
        doc_id: (len(text.encode()) + 16, crc32(text.encode()), "rows", None)
        for doc_id, text in read_texts(source_dir).items()
    }
    assert sorted((row["slot"], row["shard"]) for row in rows) == [
        divmod(i, 40) for i in range(len(rows))
    ]
