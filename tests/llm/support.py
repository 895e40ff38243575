"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe
from tillstone.llm.tables import DOCUMENTS
from tillstone.sources.tables import Table

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "at band count depth digest doc draw end entry first kept label labels lines n_tokens n_words node passage piece "
    "place print row row_key score segments shard spans start tokens words"
).split()


def generate_text(seed: int, num_words: int, words_per_line: int = 25) -> str:
    """Generate sentences of random pseudo-words in which word trigrams are unlikely to repeat."""
    rng = Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blank texts, duplicate rows and IDs, a very long text and a very long word."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\f\r "),
        (None, None),
        (None, generate_text(904, 70)),
        *[(905, generate_text(905, 70))] * 3,
        (906, generate_text(906, 70)),
        (906, generate_text(907, 70)),
        (908, generate_text(908, 40_000)),
        (909, "x" * 300_000),
        (-910, "É ß 📦\0 İ   ١٢٣"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], table: Table = DOCUMENTS
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to check that operators handle name collisions."""
    return with_conflicting_columns(make_dataframe(spark, table, rows).repartition(3))
