from collections import Counter

import pytest
from pyspark.sql.functions import lit

from rollbook.llm.manifest import Manifest, build_manifest
from tests.builders import (
    NO_BROADCAST_CONFIG,
    make_df,
    largest_partition_share,
    collect_sorted,
)
from tests.llm.brute_force import leaf_of, build_merkle_proofs, sha256
from tests.llm.corpus import EDGE_CASE_TEXTS

DOCS_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"

# Group sizes are near powers of three and eight, and the keys sort differently in UTF-8 and UTF-16.
DOC_COUNTS_BY_LANG = {
    None: 9,
    "": 1,
    "de": 8,
    "en": 65,
    "top": 2,
    "Z": 27,
    "Ａ": 3,
    "\U0001f600": 1,
    "é": 10,
    "=": 4,
}
LANGUAGES = [lang for lang, size in DOC_COUNTS_BY_LANG.items() for _ in range(size)]
DOCS = [
    {
        "doc_id": 37 * n % 131 - 20,
        "source": "web" if n % 5 else None,
        "lang": lang,
        "n_chars": n or None,
        "text": text,
    }
    for n, (lang, text) in enumerate(
        zip(LANGUAGES, [*EDGE_CASE_TEXTS, *map("Text {}".format, range(200))])
    )
]
EDGE_CASE_DOCS = [
    *DOCS,
    DOCS[40],
    DOCS[41] | {"text": "same id"},
    DOCS[42] | {"doc_id": None},
    {"doc_id": None},
]


def collect_proofs(proofs_df):
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in proofs_df.collect()
    )


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(make_df(spark, DOCS_SCHEMA, EDGE_CASE_DOCS))


def test_proofs_match_brute_force_on_edge_case_rows(manifest):
    assert collect_proofs(manifest.proofs()) == Counter(
        build_merkle_proofs(EDGE_CASE_DOCS)
    )


def test_proofs_are_independent_of_partitioning_and_extra_columns(own_session):
    conflicting_columns = dict.fromkeys(
        ["tree", "lo", "hi", "digest", "rank", "size", "level", "leaf"], lit("own")
    )
    docs = (
        make_df(own_session(NO_BROADCAST_CONFIG), DOCS_SCHEMA, EDGE_CASE_DOCS[::-1])
        .repartition(5)
        .withColumns(conflicting_columns)
    )
    ternary_manifest = build_manifest(docs, fan_out=3)
    assert collect_proofs(ternary_manifest.proofs()) == Counter(
        build_merkle_proofs(EDGE_CASE_DOCS, fan_out=3)
    )
    assert collect_sorted(ternary_manifest.verify(docs), "verified") == [(True,)] * len(
        EDGE_CASE_DOCS
    )


def test_small_manifest_matches_hand_computed_proofs(spark):
    rows = [
        (2, None, "en", None, "é"),
        (1, "a", "en", 0, ""),
        (3, None, None, None, None),
    ]
    leaf1 = sha256("1:11:a2:en1:00:")
    leaf2 = sha256("1:2-2:en-2:é")
    leaf3 = sha256("1:3----")
    root = sha256(leaf3, sha256(leaf1, leaf2))
    assert sorted(
        collect_proofs(build_manifest(make_df(spark, DOCS_SCHEMA, rows)).proofs())
    ) == [
        (1, leaf1, sha256(leaf1, leaf2), root, (("", leaf2), (leaf3, ""))),
        (2, leaf2, sha256(leaf1, leaf2), root, ((leaf1, ""), (leaf3, ""))),
        (3, leaf3, leaf3, root, (("", sha256(leaf1, leaf2)),)),
    ]


def test_child_ranges_cover_parent_range_without_gaps_or_overlaps(manifest):
    for node in manifest.nodes.where("level > 0").collect():
        assert [node.lo, *(child.hi for child in node.children)] == [
            *(child.lo for child in node.children),
            node.hi,
        ]


def test_detects_modified_unknown_and_missing_rows(spark, manifest):
    modified_rows = [
        DOCS[0] | {"text": ""},
        DOCS[20] | {"lang": "de"},
        DOCS[21] | {"n_chars": 0},
    ]
    input_df = make_df(
        spark,
        DOCS_SCHEMA,
        [*modified_rows, {"doc_id": 999}, *EDGE_CASE_DOCS[1:20], *EDGE_CASE_DOCS[23:]],
    )
    result = manifest.verify(input_df).collect()
    assert len(result) == len(EDGE_CASE_DOCS)
    failed = {row.doc_id: row.leaf for row in result if not row.verified}
    assert failed == {999: None} | {
        DOCS[n]["doc_id"]: leaf_of(DOCS[n]) for n in (0, 20, 21)
    }
    assert collect_sorted(manifest.missing_from(input_df), "doc_id") == sorted(
        (DOCS[n]["doc_id"],) for n in (0, 20, 21, 22)
    )


def test_manifest_save_load_round_trip(spark, manifest, tmp_path):
    manifest.save(str(tmp_path / "manifest"))
    loaded = Manifest.load(spark, str(tmp_path / "manifest"))
    assert loaded.root == manifest.root and collect_proofs(loaded.proofs()) == Counter(
        build_merkle_proofs(EDGE_CASE_DOCS)
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    docs = make_df(spark, DOCS_SCHEMA, DOCS[5:6])
    assert collect_sorted(
        build_manifest(docs).verify(docs), "root", "size(proof)", "verified"
    ) == [(leaf_of(DOCS[5]), 0, True)]
    empty_manifest = build_manifest(docs.limit(0))
    assert (
        empty_manifest.root is None
        and collect_sorted(empty_manifest.proofs()) == []
        and collect_sorted(empty_manifest.verify(docs), "verified") == [(False,)]
    )


def test_proofs_for_single_group_are_spread_across_partitions(own_session):
    docs = (
        own_session(NO_BROADCAST_CONFIG)
        .range(2_000)
        .selectExpr("id AS doc_id", "'en' AS lang")
    )
    assert (
        largest_partition_share(
            build_manifest(docs, fields=["doc_id"], fan_out=16).proofs()
        )
        < 0.25
    )
