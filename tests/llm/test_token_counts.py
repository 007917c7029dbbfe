import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.token_counts import PreTokenizer, count_tokens, tokenizer_path
from riskloom.sources.tables import read_table
from tests.llm.corpus import assert_rows_equal, generate_text, table
from tests.support import data_dir, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x1c\x85\u2003\u200b'sd1²!<é中😀\u0301\x00",
    "  ",
    "ll",
    "re",
    "word",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))


def ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=1_000)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_pretokens_matches_encoding_full_text(tokenizer, texts):
    pretokens, offsets = PreTokenizer(["<|endoftext|>"]).split(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        token_ids = [
            token_id
            for pretoken in pretokens[start:end].to_pylist()
            for token_id in ids(tokenizer, pretoken)
        ]
        assert token_ids == ids(tokenizer, text)


def test_split_returns_expected_pretokens():
    assert PreTokenizer([]).split(pa.array(["Go,  go 42!\nNow"]))[0].to_pylist() == [
        "Go",
        ",",
        " ",
        " go",
        " 42",
        "!",
        "\n",
        "Now",
    ]


def test_corpus_token_counts_match_tokenizers_library(spark, tokenizer):
    rows = collect_sorted_tuples(
        read_table(spark, data_dir("sf0.01"), "documents"), "doc_id", "text"
    )
    expected_counts = [
        (doc_id, len(text.encode()), len(ids(tokenizer, text))) for doc_id, text in rows
    ]
    assert_rows_equal(
        queries.token_counts(spark, data_dir("sf0.01")),
        [(*row, row[2] > 512) for row in expected_counts],
    )


@pytest.mark.parametrize("n_common", [0, 20])
def test_edge_case_rows_with_both_join_strategies(spark, tokenizer, n_common):
    texts = [
        None,
        "",
        " ",
        "a  <|endoftext|> it's",
        "x" * 20_000,
        generate_text(random.Random(1), 100_000),
    ]
    rows = [
        *enumerate(texts),
        (9, "twice the same"),
        (9, "twice the same"),
        (9, "another"),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        table(spark, rows), tokenizer_path(queries.TOKENIZER), n_common=n_common
    )
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(ids(tokenizer, text)))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted_tuples(
        count_tokens(table(spark, rows), tokenizer_path(queries.TOKENIZER))
    ) == [(1, 0, 0)] * len(rows)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(table(spark, []), tokenizer_path("word_bpe_49k.json"))
