"""Helpers for building small test tables and reading results as plain Python values."""

import csv
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 3, 5, 12, tzinfo=UTC)


def post(
    seq,
    dataset_id=1,
    id=None,
    author="Ann",
    tags=(),
    mentions=(),
    urls=(),
    photos=None,
    profile=None,
    **fields,
) -> dict:
    """Build a `posts` row. Passing None for an entity list makes it null rather than empty."""

    def to_structs(key, values):
        return None if values is None else [{key: value} for value in values]

    id = 1000 + seq if id is None else id
    media = photos and [
        {"type": "photo", "media_url": url, "expanded_url": url} for url in photos
    ]
    return {
        "dataset_id": dataset_id,
        "seq": seq,
        "id": id,
        "id_str": str(id),
        "user": {"screen_name": author, **(profile or {})},
        "entities": {
            "hashtags": to_structs("text", tags),
            "user_mentions": to_structs("screen_name", mentions),
            "urls": to_structs("expanded_url", urls),
            "media": media,
        },
        **fields,
    }


def dataset(dataset_id, **fields) -> dict:
    """Build a `datasets` row, defaulting to a finished, private dataset."""
    return {
        "dataset_id": dataset_id,
        "text": f"term{dataset_id}",
        "date_path": f"folder-{dataset_id}",
        "user": "ann",
        "status": "FINISHED: RunFlow",
        "created": BASE_TIMESTAMP,
        **fields,
    }


def _build_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(_build_arrow_table(schema, rows))


def write_rows(path: Path, schema: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(schema, rows), path)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def list_part_files(directory) -> list[Path]:
    return sorted(Path(directory).glob("part-*"))


def read_csv_records(directory) -> tuple[list[str], list[list[str]]]:
    """Read a dataset's CSV part files with the `csv` module and return the header and records."""
    headers, records = set(), []
    for file in list_part_files(directory):
        with file.open(newline="", encoding="utf-8") as stream:
            header, *rows = csv.reader(stream)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


def get_file_mtimes(root_dir) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `root_dir`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }
