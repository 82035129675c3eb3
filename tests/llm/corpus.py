"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": ["th", "ing", "sh", "ow", "ed", "ly", "wh", "ck"],
    "south": ["ció", "ña", "os", "que", "lla", "rr", "ez", "do"],
    "east": ["ж", "ка", "ов", "ни", "щё", "ть", "ры", "по"],
}


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate text from synthetic words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "1234 5678 !!!",
    "Same text.",
    "Same text.",
    "  two  spaces\n\nand\x00a nul ",
    "Ünïcödé ÉÉ İstanbul ſ K 漢字かな 🙂🙂 é    ▁mark �",
    "a" * 30_000,
    " " * 12_000 + "end",
    generate_text(1, 60_000),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, sorted by ``doc_id``."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]
