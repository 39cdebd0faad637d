"""Detect credentials and distinguish live secrets from examples by how widely they occur.

Regex patterns find candidates. Distinct repositories and owners are then counted per value hash
across the whole corpus. A value shared by many owners is a copied example, while a high-entropy
value with a single owner is probably live. These counts also allow tokens that match no known
format to be reported. Raw values never leave the task that finds them.
"""

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from math import log2
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.functions.expressions import first_matching_label, alias_expressions
from larder.llm.corpus import select_document_texts
from larder.llm.tasks import Batches, Columns, split_batches_by_size, map_batches
from larder.operators.joins import lookup
from larder.storage.scratch import materialize


class SecretPattern(NamedTuple):
    """A regex whose only capture group is the secret value, and the value's minimum length."""

    pattern: str
    min_length: int


# Known formats, which are always reported. A finding spans the whole match.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": SecretPattern(r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": SecretPattern(r"([0-9a-f]{24,})", 24),
}

# Any other long token, which is reported only if it is classified as live.
OPAQUE = "opaque"
_OPAQUE_TOKEN = r"[A-Za-z0-9+/_-]{16,}"
_ADJACENT_DIGIT_LETTER = "[0-9][A-Za-z]|[A-Za-z][0-9]"

# Substrings that indicate a placeholder value.
_PLACEHOLDER = re.compile(
    "example|sample|dummy|changeme|placeholder|redacted|your|xxxx|123456"
)
_MIN_ENTROPY_PER_CHAR = 2.5

_CANDIDATE_FIELDS = ("kind", "start", "end", "value_hash", "looks_live")
_CANDIDATE_SCHEMA = (
    "doc_id bigint, owner string, repository string, "
    "kind string, start int, end int, value_hash string, looks_live boolean"
)
_FINDING_STRUCT = "struct(start, end, kind, verdict, owners, repositories, value_hash)"


def is_likely_secret(value: str) -> bool:
    """Return whether a value mixes digits and letters, has high entropy and isn't a placeholder."""
    if len(re.findall("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", value)) < 3:
        return False
    probabilities = (count / len(value) for count in Counter(value).values())
    entropy = -sum(p * log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_PER_CHAR and not _PLACEHOLDER.search(value.lower())


def _candidates(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, value) per candidate. Candidates of the same kind don't overlap."""
    matched_mask = bytearray(len(text))
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield kind, *match.span(), match[1]
    for match in re.finditer(_OPAQUE_TOKEN, text):
        if matched_mask.find(1, *match.span()) < 0 and is_likely_secret(match[0]):
            yield OPAQUE, *match.span(), match[0]


def _scan_texts(batches: Batches) -> Columns:
    """Prefilter each batch with a linear-time regex, then scan matching texts for candidates."""
    prefilter = "|".join(
        [*(spec.pattern for spec in SECRET_PATTERNS.values()), _ADJACENT_DIGIT_LETTER]
    )
    for batch in split_batches_by_size(batches):
        filtered = batch.filter(pc.match_substring_regex(batch["text"], prefilter))
        candidates = [
            (
                row,
                kind,
                start,
                end,
                sha256(value.encode()).hexdigest(),
                is_likely_secret(value),
            )
            for row, text in enumerate(filtered["text"].to_pylist())
            for kind, start, end, value in _candidates(text)
        ]
        if candidates:
            rows, *details = zip(*candidates)
            metadata = filtered.drop_columns("text").take(list(rows))
            yield dict(
                zip(
                    [*metadata.column_names, *_CANDIDATE_FIELDS],
                    [*metadata.columns, *details],
                )
            )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, pre-aggregating before each shuffle."""
    occurrences = candidates.select("value_hash", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("value_hash", "owner").count()
    return per_owner.groupBy("value_hash").agg(
        *alias_expressions(owners="count(*)", repositories="sum(count)")
    )


def find_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return each document's ``findings``, sorted by start, with offsets in code points.

    ``owner`` and ``repository`` are SQL expressions; all nulls count as one value. The verdict is
    the first of these that applies:

    - ``example`` if the value has at least ``min_example_owners`` owners, or has multiple owners
      and occurs in at least ``min_example_repositories`` repositories;
    - ``weak`` if the value doesn't look randomly generated;
    - ``live`` if it has a single owner, otherwise ``shared``.

    Texts are scanned in full. Null or empty texts have no findings, and empty input returns no
    rows. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    texts = select_document_texts(
        documents, f"string({owner}) AS owner", f"string({repository}) AS repository"
    )
    candidates = materialize(map_batches(texts, _scan_texts, _CANDIDATE_SCHEMA))
    widely_copied = f"owners > 1 AND repositories >= {min_example_repositories}"
    verdict = first_matching_label(
        {
            "example": f"owners >= {min_example_owners} OR ({widely_copied})",
            "weak": "NOT looks_live",
            "live": "owners = 1",
            "shared": "true",
        }
    )
    findings = (
        lookup(candidates, _count_owners_and_repositories(candidates), ["value_hash"])
        .selectExpr("*", f"{verdict} AS verdict")
        .where(f"kind <> '{OPAQUE}' OR verdict = 'live'")
        .groupBy("doc_id")
        .agg(
            *alias_expressions(findings=f"sort_array(collect_list({_FINDING_STRUCT}))")
        )
    )
    joined = texts.select("doc_id").join(findings, "doc_id", "left")
    return joined.selectExpr("doc_id", "coalesce(findings, array()) AS findings")
