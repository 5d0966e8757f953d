"""Read and write RFC 4180 CSV: UTF-8, a header per file, CRLF line endings and verbatim fields.

Spark's CSV writer adds the header and names each file within the write task, but it converts line
feeds inside fields to CRLF. The rare records that contain a line feed are therefore excluded from
the main write and appended to the same folders as pre-serialized text.
"""

import math
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    from_csv,
    lit,
    pmod,
    replace,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gurney.sources import csv_records, files

CRLF = "\r\n"
# Limit file size because each output file is read back by a single task.
ROWS_PER_FILE = 1_000_000

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "mode": "FAILFAST"}
_VERBATIM = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Long-format rows are highly repetitive, so even the fastest level compresses them well.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_partitioned(
    rows: DataFrame, folder: str, part: Column, required_parts: Collection[str] = ()
) -> None:
    """Write rows as CSV, partitioned by the ``part`` expression into ``part=<name>`` subfolders.

    Any partition in ``required_parts`` that has no rows gets a header-only file.
    """
    spark = rows.sparkSession
    _write(rows, folder, {"part": part.cast("string")})
    for name in set(required_parts).difference(files.list_partitions(spark, folder)):
        header = ",".join(rows.columns) + CRLF
        files.create_text_file(spark, f"{folder}/part={name}/part-00000.csv", header)


def write_unpartitioned(rows: DataFrame, folder: str, gzip: bool = False) -> None:
    """Write all rows as CSV to one folder. An empty DataFrame produces a header-only file.

    If ``gzip`` is set, the files are compressed and use the ``.csv.gz`` extension.
    """
    _write(rows, folder, {}, gzip)


def read_internal(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read CSV files written by this module."""
    options = {**_DIALECT, "multiLine": True, "lineSep": CRLF}
    return spark.read.csv(paths, schema, enforceSchema=False, **options)


def read_external(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read external CSV files, failing on a header mismatch or malformed record.

    Large files are always split across tasks. Spark's reader can only split files with one record
    per line, so an initial scan checks for multiline records and falls back to ``csv_records``.
    """
    if not csv_records.has_line_breaks(spark, path):
        return spark.read.csv(path, schema, enforceSchema=False, **_DIALECT)
    options = {name: _DIALECT[name] for name in ("escape", "mode")}
    fields = from_csv("record", schema.toDDL(), options).alias("fields")
    return (
        csv_records.read_records(spark, path, schema).select(fields).select("fields.*")
    )


def _write(
    rows: DataFrame, folder: str, parts: dict[str, Column], gzip: bool = False
) -> None:
    string_cols = [
        col(name) for name, data_type in rows.dtypes if data_type == "string"
    ]
    has_line_feed = (column.contains("\n") for column in string_cols)
    is_multiline = reduce(or_, has_line_feed, lit(False)).eqNullSafe(True)
    output_df = rows.withColumns(parts)
    observation = Observation()
    single_line_df = output_df.observe(
        observation, count_if(is_multiline).alias("n")
    ).where(~is_multiline)
    writer = single_line_df.select(
        *(col(name).cast("string") for name in output_df.columns)
    ).write
    writer.options(
        **_DIALECT, **_VERBATIM, lineSep=CRLF, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.options(**(_GZIP if gzip else {})).partitionBy(*parts).csv(folder)
    if n_multiline := observation.get.get("n"):
        lines = output_df.where(is_multiline).select(_line(rows), *parts)
        n_files = math.ceil(n_multiline / ROWS_PER_FILE)
        _append_csv_lines(lines, ",".join(rows.columns), folder, n_files, gzip)


def _line(rows: DataFrame) -> Column:
    """Return a column that serializes each row as a CSV record."""

    def format_field(name: str) -> Column:
        text = coalesce(col(name).cast("string"), lit(""))
        needs_quoting = reduce(or_, map(text.contains, ',"\r\n'))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(needs_quoting, quoted).otherwise(text)

    return concat_ws(",", *map(format_field, rows.columns)).alias("line")


def _append_csv_lines(
    lines: DataFrame, header: str, folder: str, n_files: int, gzip: bool
) -> None:
    """Write serialized records to ``n_files`` files per partition, each with a header.

    The text writer uses a ``.txt`` extension, so the files are renamed afterwards. There is one
    file per ``ROWS_PER_FILE`` multiline records, regardless of the table's task or file count.
    """
    spark = lines.sparkSession
    parts = lines.columns[1:]
    bucketed = lines.withColumn(
        "file", pmod(xxhash64("line", spark_partition_id()), n_files)
    )
    headers = lines.withColumn("line", lit(header)).distinct()
    headers = headers.withColumn("file", explode(sequence(lit(0), lit(n_files - 1))))
    all_lines = headers.withColumn("place", lit(0)).union(
        bucketed.withColumn("place", lit(1))
    )
    sorted_lines = all_lines.repartition(*parts, "file").sortWithinPartitions(
        *parts, "file", "place"
    )
    options, suffix = (_GZIP, ".gz") if gzip else ({}, "")
    with files.temporary_folder(spark, folder) as temp_dir:
        writer = sorted_lines.drop("place").write.options(**options)
        writer.partitionBy(*parts, "file").text(f"{temp_dir}/all", lineSep=CRLF)
        for part in (
            files.list_partitions(spark, f"{temp_dir}/all") if parts else [None]
        ):
            subdir = f"/part={part}" if parts else ""
            temp_files = files.find_files_by_suffix(
                spark, f"{temp_dir}/all{subdir}", f".txt{suffix}"
            )
            for index, temp_file in enumerate(temp_files):
                name = f"part-multiline-{index:05d}.csv{suffix}"
                files.move(spark, temp_file, f"{folder}{subdir}/{name}")
