"""Small test corpora. All words, including insults, are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.rows import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    document id variant body anchor anchors start copies kept spans n_removed score toxic label words characters
    fingerprint component normalised row host path ids prompt
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one two",
    "  spaced\t\tout \r\n\r\n and\x0bon  ",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ é ﬁn 疫苗 👩‍👩‍👧",
    "no break wide\u0085next line\x1cfield\x00nul",
    "it's we'LL don't 12345 3.14 <|endoftext|> <unk> ▁ #*$%&|<>",
]


def generate_text(
    rng: Random,
    n_words: int,
    stopwords: Sequence[str] = ("the", "of", "and", "to", "in"),
) -> str:
    """Generate sentences in which about a third of the words are stopwords and the rest are nearly unique."""
    words = [
        (
            rng.choice(stopwords)
            if rng.random() < 1 / 3
            else "".join(rng.choices("aeioubdklmnrst", k=7))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def documents(
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame. Ids default to a sequence from 0, and unspecified columns are null."""
    columns = {"doc_id": ids or range(len(texts)), "text": texts, **columns}
    return make_df(
        SCHEMA, [dict(zip(columns, values)) for values in zip(*columns.values())]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus a map column whose name needs quoting."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        | {"a.b c": F.create_map(F.lit(1), F.lit(2))}
    )


def labels(values: Sequence[int | None]) -> DataFrame:
    return make_df(
        "doc_id bigint, label int",
        [{"doc_id": i, "label": value} for i, value in enumerate(values)],
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``, nulls last."""
    return df.orderBy(F.asc_nulls_last("doc_id")).collect()
