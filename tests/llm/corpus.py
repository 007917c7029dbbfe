"""Synthetic texts and DataFrame helpers for the corpus operator tests."""

import random

from riskloom.sources.small_tables import create_local_df
from tests.support import collect_sorted_tuples

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ".split()
FUNCTION_WORDS = "the of and to a in".split()
INSULTS = "idiot moron worthless pathetic".split()

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id key data node root size count copies spans passage stretch shard group doc plan target rate score host "
    "path rule verdict words language part row shape blocks stays item_id distance n_words kept copy_no cut digest "
    "tree position route phrase anchor n_removed"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        return (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, new_words: list[str]) -> str:
    """Return ``text`` with each of ``new_words`` replacing a different randomly chosen word."""
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), len(new_words)), new_words, strict=True
    ):
        words[index] = word
    return " ".join(words)


def generate_labelled_texts(rng: random.Random, n_texts: int) -> list[tuple[str, int]]:
    """Generate synthetic (text, label) pairs. Every fourth text contains insults and is labelled 1."""
    texts = [generate_text(rng, rng.randint(15, 80)) for _ in range(n_texts)]
    return [
        (
            (text, 0)
            if i % 4
            else (replace_random_words(rng, text, rng.sample(INSULTS, 2)), 1)
        )
        for i, text in enumerate(texts)
    ]


def table(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame from ``rows``, adding a dummy column for each conflicting name not already in the schema."""
    df = create_local_df(spark, rows, schema)
    return df.selectExpr(
        "*",
        *[
            f"'extra' as `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def assert_rows_equal(df, expected) -> None:
    """Assert that ``df`` contains exactly the ``expected`` rows, ignoring order."""
    assert sorted(map(repr, collect_sorted_tuples(df))) == sorted(
        map(repr, map(tuple, expected))
    )
