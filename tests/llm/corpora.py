"""Small synthetic corpora and pure Python reference implementations for checking results."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = """
row key size host stats kept doc variant digest words start shard node block origin identity found
n_words _salt _range
""".split()


def table(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given column names and Arrow types."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    Extra columns are added to expose name collisions.
    """
    docs_df = table(spark, rows, doc_id="int64", text="string", source="string")
    return docs_df.withColumns(dict.fromkeys([*CLASHING_NAMES, "a.b"], F.lit("extra")))


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    formatters = {0: str.capitalize, 11: "{}.".format}
    return " ".join(formatters.get(n % 12, str)(word) for n, word in enumerate(words))


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with nulls, empty and huge texts, duplicate rows and IDs, and unusual characters."""
    texts = [None, "", " \t\n\x0b\x0c\r", "one", "É é 😀 x\x00y \x1c", "x" * 70_000]
    rows = list(
        enumerate(
            [*texts, generate_text(60_000, 9001), generate_text(70, 9002)], first_id
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(70, 9003)),
        (None, generate_text(70, 9004)),
        (None, None),
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def row_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect the given columns of ``rows`` as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.select(*columns).collect()))
