"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "change",
    "text_hash",
    "features",
    "trusted",
    "pos",
    "col",
    "line",
    "high",
    "size",
    "digest",
    "group",
    "root",
    "item",
    "sequence",
    "rank",
    "word",
    "count",
    "start",
    "owner",
    "payload",
    "node",
    "tile",
    "odd. name",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    "\n\n",
    " \t\r\x0b\x0c ",
    "one",
    "two words",
    "ÄÖÜ İ ß ΑΣ",
    "no break space   x",
    "𝒳 😀 é é",
    "nul\x00byte \x1c\x1f",
    "ends with space ",
    "it's they'RE 1234 3.14",
    "a  \n\n  b\r\n\r\nc",
)

_EDGE_CASE_FRAGMENTS = (
    *" \n\t\r\x85\xa0\u2003\u3000\x1c\u0301\u0338'.,=<1eΣ",
    "  ",
    "'s",
    "aaa",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
)
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map("".join),
    min_size=1,
)

_SYLLABLES = (
    "an ber co den el fa gor hin is jo ka lem mu nor op qua ri sto tu ver".split()
)
_SHORT_WORDS = "the of and to in a is it on as".split()
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for index in range(num_words):
        word = (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        is_sentence_start = not parts or parts[-1][-2] == "."
        suffix = (
            "."
            if index == num_words - 1
            else rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        )
        parts.append((word.capitalize() if is_sentence_start else word) + suffix)
    return "".join(parts)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return make_df(spark, schema, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns with potentially conflicting names, which every operator must tolerate."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def read_table_rows(source_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a test table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{source_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values(),
            strict=True,
        )
    )


def reference_split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER_TABLE))
