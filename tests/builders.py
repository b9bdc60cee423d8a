"""Builders for small test tables and files. All indexes, companies and numbers are synthetic."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from indexfeed.schemas import LANDING_SCHEMA, RAW_SCHEMA

TOTAL_LABEL = "Quantidade Teórica Total"
HEADER = "Código;Ação;Tipo;Qtde. Teórica;Part. (%)"
NOON = datetime(2025, 2, 10, 12, tzinfo=UTC)

# Three days spanning a month end and a weekend, with a constituent exit, a re-entry and a late addition.
THREE_DAY_FILES = {
    "DEMODia_30-01-25.csv": [
        "AAAA3;AÇÚCAR SA;ON;3.000.000.000;50,000;",
        "BBBB4;BANCO B;PN;2.000;37,500;",
        "CCCC3;CAFÉ C;ON;500;12,500;",
        f"{TOTAL_LABEL};;;3.000.002.500;100,000;",
    ],
    "DEMODia_31-01-25.csv": [
        "AAAA3;AÇÚCAR SA;ON;3.100.000.000;60,250",
        "BBBB4;BANCO B;PN;1.000;39,750",
        f"{TOTAL_LABEL};;;3.100.001.000;100,000",
    ],
    "DEMODia_03-02-25.csv": [
        "AAAA3;AÇÚCAR SA;ON;2.900.000.000;55,000;",
        "CCCC3;CAFÉ C;ON;700;20,000;",
        "DDDD11;DELTA;UNT;10.000;25,000;",
        f"{TOTAL_LABEL};;;2.900.010.700;100,000;",
    ],
}


def make_file_bytes(
    lines: Sequence[str], line_end: str = "\n", title: str = "Carteira"
) -> bytes:
    """Build the bytes of a portfolio file with the standard title and header lines."""
    return "".join(line + line_end for line in [title, HEADER, *lines]).encode(
        "iso-8859-1"
    )


def write_landing_files(
    folder: Path,
    files: Mapping[str, Sequence[str] | bytes],
    hours_later: int = 0,
    line_end: str = "\n",
) -> str:
    """Write files, given as data lines or raw bytes, to a landing directory."""
    folder.mkdir(parents=True, exist_ok=True)
    landed_at = (NOON + timedelta(hours=hours_later)).timestamp()
    for name, content in files.items():
        (folder / name).write_bytes(
            content
            if isinstance(content, bytes)
            else make_file_bytes(content, line_end)
        )
        os.utime(folder / name, (landed_at, landed_at))
    return str(folder)


def make_delivery(
    file_id: int,
    file_name: str,
    content: Sequence[str] | bytes,
    hours_later: int = 0,
    **columns: object,
) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "landed_at": NOON + timedelta(hours=hours_later),
        "content": content if isinstance(content, bytes) else make_file_bytes(content),
        **columns,
    }


def make_raw_row(
    code: str | None, day: str | date, weight: str | None = "1,000", **columns: object
) -> dict:
    date_token = day if isinstance(day, str) else day.strftime("%d-%m-%y")
    index_code = columns.get("index_code", "DEMO")
    defaults = {
        "index_code": index_code,
        "file_name": f"{index_code}Dia_{date_token}.csv",
        "quantity": "100",
        "loaded_at": NOON,
    }
    return {
        **defaults,
        "code": code,
        "snapshot_date": date_token,
        "weight": weight,
        **columns,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    """Create a local DataFrame from tuples or dicts, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, RAW_SCHEMA)


def january(day: int) -> date:
    return date(2025, 1, day)


def make_positions_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a positions DataFrame from (index code, symbol, day of January, weight, quantity) tuples."""
    schema = "index_code string, symbol string, snapshot_date date, weight_pct double, quantity bigint"
    return make_df(
        spark,
        [
            (index_code, symbol, january(day), *values)
            for index_code, symbol, day, *values in rows
        ],
        schema,
    )


def make_deliveries_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, LANDING_SCHEMA)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def data_files(folder: Path | str) -> dict[str, int]:
    """Map each Parquet file under a directory to its modification time, to detect which files a job changed."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def stop(*args: object, **options: object) -> None:
    """Raise ``OSError`` to simulate a failing job step."""
    raise OSError("stopped")
