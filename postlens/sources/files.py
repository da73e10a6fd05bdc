"""Read and write CSV, JSON and text files partitioned into `dataset_id=<id>` directories.

A large dataset is written by multiple tasks. Reading its part files in file name order preserves
the row order. Writers fail if the output path already exists.
"""

import csv
import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    raise_error,
    replace,
    struct,
    to_csv,
    to_json,
    url_decode,
)

from postlens.filesystem import (
    Location,
    create_in_task,
    create_directory_reader,
    new_folder,
)
from postlens.scale.limits import is_small, task_count_for_input
from postlens.scale.ordering import with_presorted_position
from postlens.scale.skew import force_repartition

# Spreadsheet-compatible RFC 4180: minimal quoting, quotes escaped by doubling, no trimming.
CSV_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark pads part numbers to five digits, so more files than this would not sort correctly by name.
MAX_ORDERED_FILES = 100_000

# The partition directory value that Spark reads as null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A row-wise transformation that parses the `line` column into other columns.
Decoder = Callable[[DataFrame], DataFrame]


def range_partition_and_sort(
    rows: DataFrame, range_cols: Sequence[Column | str], *sort_cols: str
) -> DataFrame:
    """Range-partition by `range_cols` (hash by `dataset_id` if small) and sort each partition."""
    num_partitions = min(task_count_for_input(rows), MAX_ORDERED_FILES)
    if is_small(rows):
        return force_repartition(
            rows, ["dataset_id"], num_partitions
        ).sortWithinPartitions(*sort_cols)
    return rows.repartitionByRange(num_partitions, *range_cols).sortWithinPartitions(
        *sort_cols
    )


def _partition_by_dataset(
    rows: DataFrame, order_by: str | Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    keys = ["dataset_id", *([order_by] if isinstance(order_by, str) else order_by)]
    return range_partition_and_sort(rows, keys, *keys).select("dataset_id", *columns)


def _writer(
    rows: DataFrame, order_by: str | Sequence[str], columns: Sequence[Column | str]
) -> DataFrameWriter:
    return _partition_by_dataset(rows, order_by, columns).write.partitionBy(
        "dataset_id"
    )


def _is_new_and_mounted(spark: SparkSession, path: str) -> bool:
    """Check that `path` is new and on a local or mounted disk. Other paths use Spark's writer.

    On these disks, Hadoop may spawn a process per file and directory to set permissions, and the
    driver then moves the directories serially. That overhead dominates a small dataset's write.
    """
    target = Location(spark, path)
    return target.uri.startswith("file:") and not target.exists()


def _write_from_tasks(
    rows: DataFrame,
    path: str,
    order_by: str | Sequence[str],
    line: Column,
    extension: str,
    header: str = "",
) -> None:
    """Write non-null lines by dataset directly from tasks. `path` appears only when complete."""
    encoded_line = (
        coalesce(concat(line, lit("\n")), lit("")).cast("binary").alias("line")
    )
    partition_col = coalesce(
        col("dataset_id").cast("string"), lit(_NULL_PARTITION)
    ).alias("folder")
    lines_df = _partition_by_dataset(
        rows, order_by, [partition_col, encoded_line]
    ).drop("dataset_id")
    with new_folder(rows.sparkSession, path) as staging_dir:
        staging_uri = staging_dir.uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # A retried task overwrites the files from its previous attempt.
            part_name = f"part-{TaskContext.get().partitionId():05d}.{extension}"
            for dataset_id, chunks in groupby(
                _concat_lines_by_folder(batches), itemgetter(0)
            ):
                with create_in_task(
                    f"{staging_uri}/dataset_id={dataset_id}/{part_name}"
                ) as file:
                    file.write(header.encode())
                    file.writelines(chunk for _, chunk in chunks)
            yield from ()

        lines_df.mapInArrow(write_partition, lines_df.schema).write.format("noop").mode(
            "append"
        ).save()
        (staging_dir / "_SUCCESS").write_text("")


def _concat_lines_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield (folder, concatenated lines) for each run of equal `folder` values in each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["folder"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"])
        chunks = pc.binary_join(lines, pa.scalar(b"", batch["line"].type))
        yield from zip(runs.values.to_pylist(), chunks.to_pylist())


def write_csv(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    order_by: str,
    headers: Mapping[str, str] | None = None,
) -> None:
    """Write `columns` as CSV with a header row. `headers` maps columns to custom header names."""
    header_names = [(headers or {}).get(name, name) for name in columns]
    if _is_new_and_mounted(rows.sparkSession, path):
        csv.writer(header_buffer := io.StringIO(), lineterminator="\n").writerow(
            header_names
        )
        # Spark's writer skips a row consisting of a single empty value. `to_csv` returns null for
        # it despite being marked non-nullable, so `concat_ws` is needed to compare it safely.
        line = nullif(concat_ws("", to_csv(struct(*columns), CSV_DIALECT)), lit(""))
        return _write_from_tasks(
            rows, path, order_by, line, "csv", header_buffer.getvalue()
        )
    aliased_cols = [
        col(name).alias(alias) for name, alias in zip(columns, header_names)
    ]
    _writer(rows, order_by, aliased_cols).options(**CSV_DIALECT).csv(path, header=True)


def write_json_lines(
    rows: DataFrame, path: str, columns: Sequence[str], order_by: str
) -> None:
    """Write `columns` as one JSON object per line, including null fields."""
    if _is_new_and_mounted(rows.sparkSession, path):
        line = to_json(struct(*columns), {"ignoreNullFields": "false"})
        return _write_from_tasks(rows, path, order_by, line, "json")
    _writer(rows, order_by, columns).json(path, ignoreNullFields=False)


def write_lines(
    rows: DataFrame, path: str, column: str, order_by: str | Sequence[str]
) -> None:
    """Write a single string column as text, one line per row."""
    if _is_new_and_mounted(rows.sparkSession, path):
        return _write_from_tasks(rows, path, order_by, coalesce(column, lit("")), "txt")
    _writer(rows, order_by, [column]).text(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read saved CSV files, failing on any header or value that does not match `schema`.

    Nulls and empty strings are serialized identically, so both are read back as null.
    """
    reader = (
        create_directory_reader(spark)
        .schema(f"{schema}, dataset_id BIGINT")
        .options(**CSV_DIALECT)
    )
    return reader.csv(
        path, header=True, enforceSchema=False, multiLine=True, mode="FAILFAST"
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read saved JSON Lines files, failing on any line that does not match `schema`."""
    reader = create_directory_reader(spark).schema(f"{schema}, dataset_id BIGINT")
    return reader.json(path, mode="FAILFAST")


def _dataset_id_column(text: DataFrame) -> Column:
    """Return the `dataset_id` partition column, which may be missing only for empty input."""
    if "dataset_id" in text.columns:
        return col("dataset_id").cast("long")
    layout_error = raise_error(
        lit("text files must lie in folders named dataset_id=<id>")
    )
    return layout_error.cast("long").alias("dataset_id")


def file_name() -> Column:
    """Return each row's source file name, decoded from the URI-encoded form Spark provides."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one (dataset_id, piece, text) row, where `piece` is the file name."""
    text = create_directory_reader(spark).text(path, wholetext=True)
    return text.select(
        _dataset_id_column(text), file_name().alias("piece"), col("value").alias("text")
    )


def read_lines(
    spark: SparkSession, path: str, decode: Decoder = lambda df: df
) -> DataFrame:
    """Read text files as (dataset_id, line_no, line).

    Lines are numbered consecutively from 0 across a dataset's files in name order. Large files
    are still read in parallel as input splits. Numbering materializes the rows, so pass any
    row-wise parsing as `decode` to store only the parsed result.
    """
    text = create_directory_reader(spark).text(path)
    return _number_lines(text, _dataset_id_column(text), decode)


def read_plain_files(
    spark: SparkSession, path: str, decode: Decoder = lambda df: df
) -> DataFrame:
    """Like `read_lines`, but read an unpartitioned directory as (file, line_no, line).

    Spark skips empty files and files whose names start with `_` or `.`.
    """
    return _number_lines(
        spark.read.text(path, lineSep="\n"), file_name().alias("file"), decode
    )


def _number_lines(text: DataFrame, group_col: Column, decode: Decoder) -> DataFrame:
    source_file = col("_metadata.file_name")
    offset = col("_metadata.file_block_start")
    lines_df = text.select(
        group_col,
        source_file.alias("piece"),
        offset.alias("split"),
        text.value.alias("line"),
    )
    group_key, *value_cols = decode(lines_df).drop("piece", "split").columns
    numbered_df = with_presorted_position(
        decode(lines_df), [group_key], ["piece", "split"]
    )
    return numbered_df.select(group_key, col("position").alias("line_no"), *value_cols)
