"""Tests for classifying secrets by ownership. All credentials here are fake."""

from larder.llm.secret_scan import find_secrets
from tests.support import assert_rows_equal, make_df

COPIED = "q7w2e9r4t6y1u3i5"
OWNED = "z8x3c5v1b7n2m9k4"
PASSED_ON = "h4j8k2l6g1"
BARE = "P0o9I8u7Y6t5R4e3W"


def test_ownership_separates_examples_from_live_credentials(spark):
    rows = [
        (f"owner{n % 5}", f"repo{n % 10}", f"token={COPIED} or {COPIED}")
        for n in range(300)
    ]
    rows += [
        ("ann", "app", f"é secret: '{OWNED}'"),
        ("ann", "app", f"log in with {OWNED}"),
        ("ann", "tools", f"{BARE} passwd={PASSED_ON}"),
        (None, None, f"passwd={PASSED_ON} password=changeme internationalisations"),
    ]
    schema = "doc_id bigint, team string, project string, text string"
    documents = make_df(spark, schema, [(i, *row) for i, row in enumerate(rows)])
    findings = find_secrets(documents, "team", "project").selectExpr(
        "doc_id", "inline(findings)"
    )
    assert_rows_equal(
        findings.drop("value_hash"),
        [
            *((doc_id, 0, 22, "assign", "example", 5, 10) for doc_id in range(300)),
            (300, 2, 27, "assign", "live", 1, 1),
            (301, 12, 28, "opaque", "live", 1, 1),
            (302, 0, 17, "opaque", "live", 1, 1),
            (302, 18, 35, "assign", "shared", 2, 2),
            (303, 0, 17, "assign", "shared", 2, 2),
            (303, 18, 35, "assign", "weak", 1, 1),
        ],
    )


def test_match_below_min_length_still_consumes_input(spark):
    texts = [
        "token=token : abcdef",
        "to\u212aen=abcdef",
        "AKIAAKIA0123456789A",
        "Api_Key=abcdef",
    ]
    documents = make_df(
        spark, "doc_id bigint, text string, source string", list(enumerate(texts))
    )
    findings = find_secrets(documents).selectExpr("doc_id", "inline(findings)")
    assert_rows_equal(findings.select("doc_id", "start", "end"), [(3, 0, 14)])
