"""Small test corpora. All text is synthetic, including the low-quality and toxic samples."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NON_WHITESPACE_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ble é".split()
_FUNCTION_WORDS = "the the the of of and and to a in is that it for was on with".split()


def words(rng: random.Random, word_count: int) -> list[str]:
    def generate_word() -> str:
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return [generate_word() for _ in range(word_count)]


def generate_prose(rng: random.Random, word_count: int) -> str:
    """Generate ``word_count`` random words, grouped into sentences of up to twelve words."""
    tokens = words(rng, word_count)
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, word_count, 12)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long text, duplicate rows, and null and duplicate IDs."""
    rng = random.Random(99)
    duplicate_text = generate_prose(rng, 90)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "\x00 İß ǅ \U0001f600 é \n\n",
        "y" * 70_000,
        generate_prose(rng, 180_000),
    ]
    return [
        *enumerate(texts, first_id),
        (first_id + 20, duplicate_text),
        (first_id + 20, duplicate_text),
        (first_id + 20, generate_prose(rng, 70)),
        (None, generate_prose(rng, 80)),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    records = []
    for doc_id, text, *rest in rows:
        lang, source = rest or ("en", "web")
        records.append(
            (doc_id, text, lang, source, None if text is None else len(text))
        )
    return spark.createDataFrame(
        spark.sparkContext.parallelize(records, partitions), DOCUMENTS_DDL
    )


def with_conflicting_columns(
    docs_df: DataFrame, column_names: Iterable[str]
) -> DataFrame:
    """Add string columns with the given names, plus one with a dot in its name."""
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*column_names, "a.b"])
    )


def write_dataset(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)
