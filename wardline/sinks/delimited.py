"""Delimited-text export and its exact read-back.

Dialect: a header line of column names at the top of every file, fields
double-quoted when they hold the separator, a quote, a line break or leading
or trailing spaces, inner quotes doubled, null written as an empty unquoted
field and the empty string as ``""``.  Whitespace is never trimmed, dates are
ISO and timestamps keep their microseconds.

Lines are rendered with built-in column expressions and written with Spark's
text writer, one file per partition; the header goes in front of the first
row of each partition.  Reading uses Spark's CSV reader with a null marker
that never occurs in text, so an unquoted empty field comes back as null
while ``""`` comes back as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructType, TimestampNTZType, TimestampType

from wardline.session import configure

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
# Read-side null marker: a NUL character, which never occurs in the exported text.
NULL_MARKER = "\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _as_text(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, DateType):
        return c.cast("string")
    if isinstance(dtype, TimestampNTZType):
        # The session runs in UTC (see write_delimited), so no zone shifts the text.
        return F.date_format(c, TIMESTAMP_FORMAT)
    if isinstance(dtype, TimestampType):
        return F.date_format(c, TIMESTAMP_FORMAT + "XXX")
    return c.cast("string")


def _needs_quotes(text: Column, sep: str) -> Column:
    # The separator, a quote or a line break anywhere, a space at either end, or nothing at all.
    special = "\\t" if sep == "\t" else "\\" + sep
    return text.rlike(f'[{special}"\\r\\n]|^ | $|^$')


def field(c: Column, dtype: DataType, sep: str) -> Column:
    """One field in the dialect: empty for null, quoted (inner quotes doubled) when needed."""
    text = _as_text(c, dtype)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(_needs_quotes(text, sep), quoted).otherwise(text)


def _header(names: list[str], sep: str) -> str:
    def one(name: str) -> str:
        if any(x in name for x in (sep, '"', "\n", "\r")) or name != name.strip(" ") or name == "":
            return '"' + name.replace('"', '""') + '"'
        return name

    return sep.join(one(n) for n in names)


def render_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One text line per row, with the header line in front of each partition's first row."""
    line = F.concat_ws(sep, *[field(F.col(f"`{f.name}`"), f.dataType, sep) for f in df.schema.fields])
    first_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == F.lit(0)
    header = _header(df.columns, sep)
    return df.select(F.when(first_in_partition, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text files with a header into the new folder ``path``.

    An existing ``path`` is never replaced: the write fails and leaves it as it is.
    Without rows, one file holds the header alone.
    """
    configure(df.sparkSession)
    lines = render_lines(df, sep)
    if df.isEmpty():
        lines = df.sparkSession.createDataFrame([(_header(df.columns, sep),)], "value string").coalesce(1)
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",", multiline: bool = True) -> DataFrame:
    """Read files written by :func:`write_delimited` back into ``schema``.

    ``multiline`` allows line breaks inside quoted fields; it keeps each file
    in one task, so turn it off for large files known to have none.
    """
    return (
        spark.read.options(**_COMMON)
        .option("sep", sep)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def export_delimited(df: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Export ``df`` and return the written files read back with the source types."""
    write_delimited(df, path, sep)
    return read_delimited(df.sparkSession, path, df.schema, sep)
