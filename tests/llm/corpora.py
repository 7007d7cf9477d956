"""Small synthetic corpora and pure-Python reference implementations for operator tests."""

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import frame

ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_BLANK_WORD = r"[^\x20\x09-\x0D]+"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_CONFLICTING_COLUMN_NAMES = (
    "row block order rank shard slot label score line lines site position positions text_hash "
    "tokens topic file size group shingle n_lines_removed _lane a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words that rarely repeat across seeds."""
    rng = random.Random(seed)
    syllables = "ba ko ri mu te lan sho vé ñi dor".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case (doc_id, text) rows.

    Covers null, empty, blank, non-ASCII and very long text, and null, duplicate and boundary IDs.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, "ÉCOLE École x 😀\x00日本語 İ J̌"),
        (9005, generate_text(9005, 50_000)),
        (9006, "x" * 30_000),
        (9007, "the same row twice"),
        (9007, "the same row twice"),
        (9008, "one id"),
        (9008, "with two texts"),
        (None, "a row without an id"),
        (None, None),
        (-(2**63), "the smallest id"),
        (2**63 - 1, "the largest id"),
    ]


def documents(
    spark: SparkSession, data, schema="doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with operators' internal or output names."""
    extra_cols = [
        create_map(lit(name), lit(1)).alias(name) for name in _CONFLICTING_COLUMN_NAMES
    ]
    return frame(spark, schema, data).coalesce(2).select("*", *extra_cols)


def extract_words(text: str | None, pattern: str = ALPHANUMERIC_WORD) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def replace_words(text: str, *positions: int, mark: str = "new") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql).fetchall()
