"""The documents in these tests are synthetic, and some copies of them are deliberately corrupted."""

import random

import pytest

from riskloom.llm.manifest import Manifest, TreeLayout, build_manifest, verify_rows
from riskloom.llm.midstates import ParentNode, root_from_proof
from tests.llm.brute_force import (
    compute_root_from_proof,
    merkle_leaf,
    merkle_manifest,
    sha256,
)
from tests.llm.corpus import assert_rows_equal, generate_text, table

DOC_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def collect_manifest_rows(verification_df) -> list[str]:
    rows = verification_df.select(
        "doc_id", "leaf", "subroot", "root", "proof"
    ).collect()
    return sorted(repr((*row[:-1], list(map(tuple, row.proof)))) for row in rows)


def test_fold_resumes_from_midstate_without_reading_left_siblings():
    children = [sha256(letter) for letter in "abc"]
    for slot in range(3):
        parent = ParentNode(list(children))
        parent.children[: slot + 1] = [None] * (slot + 1)
        assert parent.fold(slot, sha256("x")) == sha256(
            *children[:slot], sha256("x"), *children[slot + 1 :]
        )
        assert parent.fold(slot, children[slot]) == parent.digest


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 6), (3, 2), (2, 3)])
def test_roots_and_proofs_match_brute_force_for_any_block_size(
    spark, arity, block_levels
):
    rng = random.Random(1)
    source_counts = {
        None: 10,
        "": 1,
        "B": 2,
        "a": 3,
        "b": 4,
        "c": 9,
        "d": 27,
        "e": 28,
        "￿": 81,
        "😀": 82,
        "hot": 250,
    }
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    rng.shuffle(sources)
    texts = [None, "", "-", "é\n😀", "1:x"]
    rows = [
        (i - 9, source, rng.choice(["en", None]), i, rng.choice(texts))
        for i, source in enumerate(sources)
    ]
    rows += [
        (None, "hot", None, None, None),
        (5, "hot", "en", 1, generate_text(rng, 100_000)),
        *[rows[0]] * 200,
    ]
    docs_df = table(spark, rows, DOC_SCHEMA)
    verification_df = verify_rows(
        build_manifest(docs_df, TreeLayout(arity=arity, block_levels=block_levels)),
        docs_df,
    )
    assert collect_manifest_rows(verification_df) == sorted(
        map(repr, merkle_manifest(rows, arity))
    )
    assert verification_df.filter(
        "verified and folded_root = root and status = 'intact'"
    ).count() == len(rows)


def test_saved_manifest_detects_altered_missing_and_unknown_rows(spark, tmp_path):
    rows = [(i, f"s{i % 2}", "en", 4, f"text {i}") for i in range(12)]
    build_manifest(table(spark, rows, DOC_SCHEMA)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    altered_rows = {
        0: (0, "s1", "en", 4, "text 0"),
        1: (1, "s1", None, 4, "text 1"),
        2: (2, "s0", "en", 4, "text 2 "),
    }
    corrupted_rows = [
        *altered_rows.values(),
        *rows[4:],
        rows[11],
        (99, "s0", "en", 3, "new"),
    ]
    verification_df = verify_rows(manifest, table(spark, corrupted_rows, DOC_SCHEMA))

    expected_statuses = [(doc_id, "altered") for doc_id in altered_rows] + [
        (3, "missing"),
        (11, "unknown"),
        (99, "unknown"),
    ]
    assert_rows_equal(
        verification_df.filter("not verified").select("doc_id", "status"),
        expected_statuses,
    )
    for row in verification_df.filter(
        "leaf is not null and status <> 'missing'"
    ).collect():
        assert root_from_proof(row.leaf, row.proof) == manifest.root
        assert row.folded_root == compute_root_from_proof(
            merkle_leaf(altered_rows.get(row.doc_id, rows[row.doc_id])), row.proof
        )
    assert manifest.layout == TreeLayout()
    assert_rows_equal(
        manifest.subroots(),
        {(f"s{row[0] % 2}", 6, row[2]) for row in merkle_manifest(rows, 3)},
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    layout = TreeLayout(fields=("url", "body"), id_col="url", group_col="site")
    schema = "url string, site int, body string"
    single_row_df = table(spark, [("u", 1, "é")], schema)
    empty_df = table(spark, [], schema)
    (row,) = verify_rows(build_manifest(single_row_df, layout), single_row_df).collect()
    assert tuple(row) == (
        "u",
        *[sha256("1:u2:é")] * 3,
        [],
        sha256("1:u2:é"),
        True,
        "intact",
    )
    empty_manifest = build_manifest(empty_df, layout)
    assert (
        empty_manifest.root is None and verify_rows(empty_manifest, empty_df).isEmpty()
    )
