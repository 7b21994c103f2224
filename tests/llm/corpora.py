"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = (
    "alternatives base_failed component count draw found key kept lang_pred licenses n n_tokens n_words node offset "
    "origin personal_data piece_ids position range row row_no rule runs score segment shard size sketch slot "
    "text_hash token values window"
).split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]


_SOME_TEXT = " ".join(generate_words(-1, 80))
_LONG_TEXT = " ".join(generate_words(-2, 60_000))

# Nulls, empty and very long texts, duplicate rows, duplicate IDs and special characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "12 34 !?"),
    (5, "Word"),
    (6, "word"),
    (7, _SOME_TEXT),
    (7, _SOME_TEXT),
    (8, _SOME_TEXT.upper()),
    (9, _LONG_TEXT),
    (10, _LONG_TEXT + " and a new ending"),
    (11, "É é ß İ\xa0x\x85y \x00 ▁ <s> 😀 日本語のテキスト\n\na b c\r\na b c\r\n"),
    (11, "another text under the same id"),
    (None, "a text that has no id at all"),
    (None, _SOME_TEXT),
    (None, None),
    (-(2**63), "the smallest id there is"),
]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame through Arrow so that scanning it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return make_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CLASHING_COLUMNS`."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))
