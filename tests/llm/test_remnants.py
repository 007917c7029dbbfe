"""The documents and benchmark items in these tests are synthetic."""

import random

from riskloom.llm.remnants import drop_residual_contamination
from tests.llm.corpus import assert_rows_equal, generate_text, table

ITEM_SCHEMA = "item_id long, text string"
ITEM_TEXT = (
    "Which river runs through the old harbour town of Quellmark and where does it end?"
)


def test_drops_only_contaminated_documents_that_retain_an_item_phrase(spark):
    long_text = generate_text(random.Random(1), 100_000)
    phrase = "Which river runs through the"
    # Each case is (doc_id, original text, cleaned text, whether the row should be kept).
    cases = [
        (1, f"Hello. {ITEM_TEXT}", f"Hello. {phrase}", False),
        (2, f"Hello. {ITEM_TEXT}", "Hello. Which river runs through", True),
        (3, f"Hello. {ITEM_TEXT}", "Hello.", True),
        (4, f"{phrase} park?", f"{phrase} park?", True),
        (
            5,
            f"{long_text} {ITEM_TEXT.replace('harbour', 'harbor')}",
            long_text + " " + phrase.upper().replace(" ", "\n "),
            False,
        ),
        (6, ITEM_TEXT, None, True),
        (7, None, "", True),
        *[(8, ITEM_TEXT, phrase, False)] * 2,
        (8, "Another text under the same id.", "Another text", True),
        (None, ITEM_TEXT, phrase, True),
    ]
    original_df, cleaned_df = (
        table(spark, [(case[0], case[text_idx]) for case in cases])
        for text_idx in (1, 2)
    )
    result_df = drop_residual_contamination(
        cleaned_df,
        original_df,
        table(
            spark,
            [(None, ITEM_TEXT), (None, ITEM_TEXT), (None, " "), (2, None)],
            ITEM_SCHEMA,
        ),
    )
    assert result_df.columns == cleaned_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [(doc_id, text) for doc_id, _, text, should_keep in cases if should_keep],
    )


def test_empty_inputs(spark):
    docs_df = table(spark, [(1, ITEM_TEXT)])
    empty_df = table(spark, [])
    assert drop_residual_contamination(
        empty_df, empty_df, table(spark, [(1, ITEM_TEXT)], ITEM_SCHEMA)
    ).isEmpty()
    assert (
        drop_residual_contamination(
            docs_df, docs_df, table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
