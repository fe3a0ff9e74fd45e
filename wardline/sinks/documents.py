"""Writing documents as files under names of their own.

Spark's file writers choose the names of their files.  The ``named_documents``
data source writes one file for each row instead, under the row's own path, from
the tasks that hold the rows.  Each file appears whole or not at all: it is written
beside its place and then renamed, so a task that is repeated only replaces its
files with the same content.  ``_SUCCESS`` in the folder says that all are there.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from wardline.sources.files import filesystem


def _place(folder: str, path: str) -> str:
    """Where a document goes; it must stay inside the folder."""
    parts = path.split("/")
    if not path or path.startswith("/") or not {"", ".", ".."}.isdisjoint(parts) or parts[0].startswith("_"):
        raise ValueError(f"not a relative file path: {path!r}")
    return f"{folder}/{path}"


@dataclass
class Written(WriterCommitMessage):
    files: int


class NamedDocumentWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, rows: Iterator[Row]) -> Written:
        fs, folder = filesystem(self.folder)
        made, files = set(), 0
        for path, text in rows:
            place = _place(folder, path)
            parent = os.path.dirname(place)
            if parent not in made:
                fs.create_dir(parent, recursive=True)
                made.add(parent)
            beside = f"{parent}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(beside) as out:
                out.write((text + "\n").encode("utf-8"))
            fs.move(beside, place)
            files += 1
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        fs, folder = filesystem(self.folder)
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(f"{folder}/_SUCCESS"):
            pass


class NamedDocumentSink(DataSource):
    """``df.write.format("named_documents")`` for rows of (path, text); option path names the folder."""

    @classmethod
    def name(cls) -> str:
        return "named_documents"

    def writer(self, schema: StructType, overwrite: bool) -> NamedDocumentWriter:
        return NamedDocumentWriter(self.options["path"].rstrip("/"))


def write_named_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write each row of (path, text) as a UTF-8 file ``folder/path`` holding the text as one line; return them read back.

    Paths are relative, without ``..``, and no two rows share one.  ``folder`` must be new.
    """
    spark = documents.sparkSession
    spark.dataSource.register(NamedDocumentSink)
    path, text = documents.columns
    documents.write.format("named_documents").mode("append").option("path", folder).save()
    back = spark.read.option("recursiveFileLookup", "true").text(folder)
    # File paths are given URL-encoded, from the file system's root.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = f"{urlsplit(folder).path}/"
    return back.select(F.substring(whole, F.locate(root, whole) + F.lit(len(root)), F.length(whole)).alias(path), F.col("value").alias(text))
