"""Decoding SAS transport (XPORT version 5) files into numeric columns.

Transport files have 80-byte header records, one 140-byte descriptor per
variable, then fixed-width observations padded with blanks to a multiple of
80 bytes.  Because observations have a fixed width, a file can be cut into
ranges of observations that are read independently.  The ``sas_transport``
data source does exactly that: planning lists the files with their sizes and
reads one header; each task reads its own file's header and one range of
observations, converts IBM hexadecimal floating point to IEEE doubles in bulk
with numpy and returns Arrow batches (which keep NaN as NaN).  Numeric missing
values ('.', '_' and 'A'-'Z' followed by zeros) become NaN.  Files with several
members are refused.  Files are opened through ``pyarrow.fs``, so local and
cluster file systems work alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wardline.sources.files import filesystem

RECORD = 80
NAMESTR_HEADER = b"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!"
MEMBER_HEADER = b"HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!"
OBS_HEADER = b"HEADER RECORD*******OBS     HEADER RECORD!!!!!!!"
# First bytes that mark a numeric missing value: '.', '_' and 'A' to 'Z'.
MISSING_MARKS = frozenset([0x2E, 0x5F, *range(0x41, 0x5B)])


def _find_record(data: bytes, marker: bytes, start: int = 0) -> int:
    pos = start
    while pos + RECORD <= len(data):
        if data[pos : pos + len(marker)] == marker:
            return pos
        pos += RECORD
    raise ValueError(f"transport file lacks {marker!r}")


def layout(data: bytes) -> tuple[list[dict], int]:
    """Variables (name, numeric, length, offset) of the first member and where its data starts."""
    member = _find_record(data, MEMBER_HEADER)
    namestr_len = int(data[member + 74 : member + 78])
    header = _find_record(data, NAMESTR_HEADER, member)
    n_vars = int(data[header + 54 : header + 58])
    start = header + RECORD
    variables = []
    for i in range(n_vars):
        ns = data[start + i * namestr_len : start + (i + 1) * namestr_len]
        variables.append(
            {
                "name": ns[8:16].decode("ascii").strip(),
                "label": ns[16:56].decode("latin-1").strip(),
                "numeric": int.from_bytes(ns[0:2], "big") == 1,
                "length": int.from_bytes(ns[4:6], "big"),
                "offset": int.from_bytes(ns[84:88], "big"),
            }
        )
    # Descriptors are padded to whole 80-byte records.
    obs = start + -(-n_vars * namestr_len // RECORD) * RECORD
    if data[obs : obs + len(OBS_HEADER)] != OBS_HEADER:
        obs = _find_record(data, OBS_HEADER, header)
    return variables, obs + RECORD


def ibm_to_ieee(raw: np.ndarray) -> np.ndarray:
    """IBM hexadecimal doubles (rows of big-endian bytes, 2 to 8 wide) to IEEE doubles."""
    n, width = raw.shape
    full = np.zeros((n, 8), dtype=np.uint8)
    full[:, :width] = raw
    words = full.view(">u8").ravel().astype(np.uint64)
    sign = (words >> np.uint64(63)).astype(bool)
    exponent = ((words >> np.uint64(56)) & np.uint64(0x7F)).astype(np.int64)
    mantissa = (words & np.uint64(0x00FFFFFFFFFFFFFF)).astype(np.float64)
    values = np.ldexp(mantissa, 4 * (exponent - 64) - 56)
    values[sign] = -values[sign]
    missing = np.isin(full[:, 0], list(MISSING_MARKS)) & (full[:, 1:] == 0).all(axis=1)
    values[missing] = np.nan
    return values


def _list_files(path: str) -> list[tuple[str, int]]:
    """Path and size of every file under ``path``."""
    fs, root = filesystem(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return [(path, info.size)]
    found = fs.get_file_info(pafs.FileSelector(root, recursive=True))
    prefix = path[: len(path) - len(root)] if "://" in path else ""
    return sorted((prefix + f.path, f.size) for f in found if f.type == pafs.FileType.File and not f.base_name.startswith((".", "_")))


# What every member of a transport file begins with.
MEMBER = b"HEADER RECORD*******MEMB"


def _header(path: str) -> tuple[list[dict], int, int]:
    """Variables, data offset and size of a file, reading only its leading bytes."""
    fs, p = filesystem(path)
    size = fs.get_file_info(p).size
    want = 1 << 15
    with fs.open_input_file(p) as f:
        while True:
            head = f.read_at(min(want, size), 0)
            try:
                variables, start = layout(head)
                return variables, start, size
            except ValueError:
                if want >= size:
                    raise
                want *= 4


def _observations(path: str, start: int, size: int, width: int) -> int:
    """Number of observations: whole rows after ``start`` minus blank padding rows.

    Padding is shorter than one 80-byte record, so only rows ending within
    the last 80 bytes can be padding; just that tail is read.
    """
    total = (size - start) // width if width else 0
    tail_rows = min(total, -(-RECORD // width) + 1)
    if tail_rows == 0:
        return 0
    fs, p = filesystem(path)
    with fs.open_input_file(p) as f:
        tail = f.read_at(tail_rows * width, start + (total - tail_rows) * width)
    rows = np.frombuffer(tail, dtype=np.uint8).reshape(tail_rows, width)
    n = total
    for i in range(tail_rows - 1, -1, -1):
        row_end = start + (total - tail_rows + i + 1) * width
        if row_end > size - RECORD and (rows[i] == 0x20).all():
            n -= 1
        else:
            break
    return n


def _column_names(variables: list[dict], use_labels: bool) -> list[str]:
    return [(v["label"] or v["name"]) if use_labels else v["name"] for v in variables]


def _decoded(cell: np.ndarray) -> pa.Array:
    """A column of fixed-width Latin-1 text, blanks at the end dropped: each byte is one code point."""
    texts = cell.astype(np.uint32).view(f"<U{cell.shape[1]}").ravel()
    return pa.array(np.strings.rstrip(texts), pa.string())


@dataclass
class TransportSlice(InputPartition):
    """One of ``parts`` equal ranges of a file's observations."""

    path: str
    part: int
    parts: int


class TransportReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.rows_per_split = int(options.get("rows_per_split", 1_000_000))
        self.schema = schema

    def partitions(self) -> list[TransportSlice]:
        files = _list_files(self.path)
        # The first file's row width tells how many ranges each file's size is worth.
        width = sum(v["length"] for v in _header(files[0][0])[0])
        parts = {path: -(-size // (max(1, width) * self.rows_per_split)) for path, size in files}
        return [TransportSlice(path, k, n) for path, n in parts.items() for k in range(n)]

    def read(self, part: TransportSlice) -> Iterator[pa.RecordBatch]:
        variables, start, size = _header(part.path)
        fields = {tuple(_column_names(variables, use_labels)) for use_labels in (False, True)}
        if tuple(self.schema.fieldNames()[1:]) not in fields:
            raise ValueError(f"{part.path}: its variables differ from those of the other files")
        width = sum(v["length"] for v in variables)
        total = _observations(part.path, start, size, width)
        first, end = (k * total // part.parts for k in (part.part, part.part + 1))
        fs, p = filesystem(part.path)
        with fs.open_input_file(p) as f:
            data = f.read_at((end - first) * width + RECORD, start + first * width)
        if MEMBER in data:
            raise ValueError(f"{part.path}: transport files with several members are not supported")
        rows = np.frombuffer(data[: (end - first) * width], dtype=np.uint8).reshape(end - first, width)
        arrays = [pa.repeat(pa.scalar(part.path), len(rows))]
        for v in variables:
            cell = np.ascontiguousarray(rows[:, v["offset"] : v["offset"] + v["length"]])
            arrays.append(pa.array(ibm_to_ieee(cell), pa.float64()) if v["numeric"] else _decoded(cell))
        yield pa.RecordBatch.from_arrays(arrays, names=self.schema.fieldNames())


class TransportFileSource(DataSource):
    """``spark.read.format("sas_transport")``: options path, use_labels, rows_per_split."""

    @classmethod
    def name(cls) -> str:
        return "sas_transport"

    def schema(self) -> StructType:
        files = _list_files(self.options["path"])
        if not files:
            raise ValueError(f"no transport files under {self.options['path']}")
        variables, _, _ = _header(files[0][0])
        use_labels = str(self.options.get("use_labels", "false")).lower() == "true"
        names = _column_names(variables, use_labels)
        return StructType(
            [StructField("source_path", StringType())]
            + [StructField(n, DoubleType() if v["numeric"] else StringType()) for n, v in zip(names, variables)]
        )

    def reader(self, schema: StructType) -> TransportReader:
        return TransportReader(self.options, schema)


def read_xpt(spark: SparkSession, path: str, use_labels: bool = False, rows_per_split: int = 1_000_000) -> DataFrame:
    """Decode every transport file under ``path`` (a file or folder) into one DataFrame.

    Files must share one variable layout.  Rows carry ``source_path``.  With
    ``use_labels`` the columns take the variable labels (which may exceed the
    8-character names) where they are set.
    """
    spark.dataSource.register(TransportFileSource)
    return (
        spark.read.format("sas_transport")
        .option("path", path)
        .option("use_labels", str(use_labels).lower())
        .option("rows_per_split", str(rows_per_split))
        .load()
    )
