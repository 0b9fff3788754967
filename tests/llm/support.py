"""Synthetic test documents, including the edge cases that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc",
    "leader",
    "salt",
    "draw",
    "logs",
    "host",
    "verdict",
    "coded",
    "exact",
    "input_0",
    "a.b c",
)

SYLLABLES = {
    "en": "the ing tion wh ly ou ed sh".split(),
    "de": "sch ung keit ei ü ß ch ver".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_df(
    spark, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )


def add_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CLASHING_COLUMNS``, plus stale columns that collide with the operator's ``output_columns``."""
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_COLUMNS, *output_columns)}
    )


def check_and_drop_clashing_columns(result: DataFrame) -> pa.Table:
    """Assert that the clashing columns are unchanged and return the remaining columns as an Arrow table."""
    table = result.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert all(set(table[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS)
    return table.drop_columns(list(CLASHING_COLUMNS))


def edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null ids, a duplicate row and an id conflict."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 30)
    texts = [
        None,
        "",
        " \t\n ",
        "x",
        "\x00\r\n😀 é",
        generate_text(rng, 40_000),
        "w" * 100_000,
    ]
    return [
        *enumerate(texts, 9_000),
        (None, generate_text(rng, 30)),
        (None, None),
        (9_100, duplicate_text),
        (9_100, duplicate_text),
        (9_100, generate_text(rng, 30)),
    ]
