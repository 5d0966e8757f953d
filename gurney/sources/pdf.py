"""Decode an archive of report PDFs into pages.

Text and table extraction uses the optional ``pdfplumber`` package, which must be installed on the
executors. Any function matching the ``Decoder`` signature can be used instead.
"""

import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Maps a file's bytes to each page's text and tables. A table is a list of rows of nullable cells.
Decoder = Callable[[bytes], list[tuple[str | None, list[list[list[str | None]]]]]]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DECODED_SCHEMA = (
    "report_id string, page_no int, page_text string, tables array<array<array<string>>>, "
    "error string"
)


def decode_with_pdfplumber(content: bytes) -> list[tuple]:
    """Extract the text and tables from each page of a PDF."""
    import pdfplumber

    with pdfplumber.open(io.BytesIO(content)) as document:
        return [(page.extract_text(), page.extract_tables()) for page in document.pages]


def stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively stream a folder's PDFs as ``(report_id, content)``, using the path as the id."""
    options = {"pathGlobFilter": "*.{pdf,PDF}", "recursiveFileLookup": True}
    files_df = spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    return files_df.select(col("path").alias("report_id"), "content")


def decode_files(
    files_df: DataFrame, decode: Decoder = decode_with_pdfplumber
) -> DataFrame:
    """Return one row per page, or a single ``error`` row for a file that cannot be decoded.

    A missing decoder dependency is not a problem with the file, so it fails the job instead.
    """

    def decode_file(report_id: str, content: bytes) -> list[tuple]:
        try:
            pages = decode(content)
        except (ImportError, MemoryError):
            raise
        except Exception as error:
            return [(report_id, None, None, None, f"{type(error).__name__}: {error}")]
        rows = [
            (report_id, page_no, *page, None)
            for page_no, page in enumerate(pages, start=1)
        ]
        return rows or [(report_id, None, None, None, "The file has no pages.")]

    def decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for report_id, content in zip(batch["report_id"], batch["content"]):
                yield pd.DataFrame(decode_file(report_id, content), dtype=object)

    return files_df.mapInPandas(decode_batches, _DECODED_SCHEMA)
