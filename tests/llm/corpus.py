"""Small synthetic test corpora and pure-Python reference implementations for checking results."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren tu sha vel dor né qui ßa zon".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "two words",
    "Écrit sans coupure  ni\x1cfin\x00",
    "😀 𝒳 漢字 かな\n\n\nend\r\n",
    "x" * 70_000,
    "again " * 3000,
]

# Column names that the operators also use, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "n_words host kept count size digest set_id text_hash row_hash row_key spans term score token_ids n_tokens "
    "containment item_ids matched_id dropped_id id row toxic verdict path replacements"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate `n_words` synthetic words, in a different sequence for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def perturb_text(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, insert or delete up to `n_edits` words in `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            SYLLABLES, k=rng.randint(0, 1)
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows, with conflicting columns added."""
    full_rows = [
        (doc_id, text, None, (*source, "site")[0], text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(spark.createDataFrame(full_rows, schema))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
