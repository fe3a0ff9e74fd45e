"""Typed and inferred loading of delimited text held in file rows.

Each file's text is split into records with a linear-time regular expression
that keeps quoted line breaks inside their record and accounts for every
character of the file, and each record is parsed with Spark's CSV parser
(``from_csv``).  Validation runs inside the file's row
with higher-order functions, so rejecting a whole file on one bad value needs
no shuffle, however large the file is.

Dialect: fields may be double-quoted, a doubled quote stands for one quote,
an unquoted empty field is null and a quoted empty field is the empty string.
A quote anywhere else makes a file invalid: what follows it can't be told apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import shared_dir

# A field in quotes, which may hold separators and line feeds; possessive quantifiers keep matching linear.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
# Null marker handed to the CSV parser: a NUL, which never occurs in text.
NULL_MARKER = "\u0000"

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
INTEGER = r"^-?(0|[1-9][0-9]*)$"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"

DECIMAL = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


@dataclass(frozen=True)
class Field:
    """A declared column: ``kind`` is text, int, bigint, double or date."""

    name: str
    kind: str
    date_format: str = "yyyy-MM-dd"

    def convert(self, s: Column) -> Column:
        if self.kind == "text":
            return s
        if self.kind == "date":
            return F.try_to_date(s, self.date_format)
        if self.kind == "double":  # a cast also takes type suffixes, as in 1.5f
            return F.when(s.rlike(DECIMAL), s.try_cast("double"))
        return s.try_cast(self.spark_type)

    def accepts(self, s: Column) -> Column:
        """True when the text is null or converts to the declared type."""
        if self.kind == "text":
            return F.lit(True)
        return s.isNull() | self.convert(s).isNotNull()

    @property
    def spark_type(self) -> str:
        return {"text": "string", "int": "int", "bigint": "bigint", "double": "double", "date": "date"}[self.kind]


def _parse_options(sep: str) -> dict:
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }


def _field_count(record: Column, sep: str) -> Column:
    outside_quotes = F.regexp_replace(record, QUOTED_FIELD, "")
    return F.size(F.split(outside_quotes, "\\Q" + sep + "\\E", -1))


def record_pattern(sep: str) -> str:
    """One record with its line end, from where the one before ended; fields are in quotes throughout or not at all."""
    field = rf'(?:{QUOTED_FIELD}|[^"\n\x{ord(sep):02x}]*+)'
    return rf"\G{field}(?:\x{ord(sep):02x}{field})*+(?:\r?\n|\r?\z)"


def split_records(text: Column, sep: str) -> Column:
    """Records of a delimited text, quoted line breaks kept; line ends dropped.

    Blank lines are records; what follows the final line feed is one only if it isn't empty.
    Null if the records don't make up the whole text, as with a stray or unclosed quote.
    """
    raw = F.regexp_extract_all(text, F.lit(record_pattern(sep)), 0)
    whole = F.aggregate(raw, F.lit(0), lambda n, r: n + F.length(r)) == F.length(text)
    raw = F.when(F.element_at(raw, -1) == F.lit(""), F.slice(raw, F.lit(1), F.size(raw) - 1)).otherwise(raw)
    return F.when(whole, F.transform(raw, lambda r: F.regexp_replace(r, r"\r?\n?\z", "")))


def _struct_schema(n: int) -> str:
    return ", ".join(f"c{i} string" for i in range(n))


def parse_typed(files: DataFrame, fields: list[Field], sep: str) -> tuple[DataFrame, DataFrame]:
    """Parse delimited files (``source_path``, ``text``) into typed rows, all or nothing per file.

    A file is rejected when its text cannot be decoded or split into records,
    its header differs from the declared names, a record has the wrong number of
    fields, or any value fails its declared type.  Returns ``(rows, rejected)`` where rows
    have ``source_path`` and the declared columns and ``rejected`` lists the
    paths of rejected files.  Validation is a ``forall`` over the file's
    records inside its row.  The checked files are stored in the shared folder,
    so that both results read them without decoding and checking again.
    """
    shared_dir(files.sparkSession)
    n = len(fields)
    schema = _struct_schema(n)
    opts = _parse_options(sep)
    header_text = sep.join(f.name for f in fields)

    def record_ok(r: Column) -> Column:
        parsed = F.from_csv(r, schema, opts)
        ok = _field_count(r, sep) == F.lit(n)
        for i, f in enumerate(fields):
            ok = ok & f.accepts(parsed[f"c{i}"])
        return ok

    records = split_records(F.col("text"), sep)
    staged = files.select(
        "source_path",
        records.alias("records"),
    )
    checked = staged.select(
        "source_path",
        "records",
        (
            F.col("records").isNotNull()
            & (F.size("records") >= 1)
            & (F.element_at("records", 1) == F.lit(header_text))
            & F.forall(F.slice("records", 2, 1 << 30), record_ok)
        ).alias("accepted"),
    ).withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))
    checked = checked.withColumn("records", F.when(F.col("accepted"), F.col("records"))).checkpoint()

    rejected = checked.where(~F.col("accepted")).select("source_path")
    data = checked.where(F.col("accepted")).select(
        "source_path", F.posexplode(F.col("records")).alias("pos", "record")
    ).where(F.col("pos") > 0)
    parsed = data.select("source_path", F.from_csv("record", schema, opts).alias("r"))
    rows = parsed.select(
        "source_path",
        *[f.convert(F.col("r")[f"c{i}"]).cast(f.spark_type).alias(f.name) for i, f in enumerate(fields)],
    )
    return rows, rejected


def parse_strings(files: DataFrame, names: list[str], sep: str) -> DataFrame:
    """Every data record of every file as text columns ``names`` (no validation)."""
    n = len(names)
    schema = _struct_schema(n)
    opts = _parse_options(sep)
    data = files.select(
        "source_path", F.posexplode(split_records(F.col("text"), sep)).alias("pos", "record")
    ).where((F.col("pos") > 0) & (F.col("record") != F.lit("")))
    parsed = data.select("source_path", F.from_csv("record", schema, opts).alias("r"))
    return parsed.select("source_path", *[F.col("r")[f"c{i}"].alias(name) for i, name in enumerate(names)])


def _header_line() -> Column:
    return F.regexp_replace(F.substring_index(F.col("text"), "\n", 1), "\r$", "")


def header_names(files: DataFrame, sep: str) -> list[str]:
    """Column names from the header line that most files have (of equals, the first file's by path)."""
    headers = files.where(F.col("text").isNotNull()).groupBy(_header_line().alias("h"))
    first = headers.agg(F.count("*").alias("n"), F.min("source_path").alias("p")).orderBy(F.desc("n"), "p").first()
    return first["h"].split(sep) if first else []


def split_by_layout(files: DataFrame, names: list[str], sep: str) -> tuple[DataFrame, DataFrame]:
    """Files whose header is ``names`` and whose records all have as many fields, and the paths of the others.

    The checked files are stored in the shared folder, since loading reads them several times.
    """
    shared_dir(files.sparkSession)
    records = split_records(F.col("text"), sep)
    fits = (_header_line() == F.lit(sep.join(names))) & F.forall(records, lambda r: _field_count(r, sep) == F.lit(len(names)))
    checked = files.withColumn("_fits", F.coalesce(fits, F.lit(False))).checkpoint()
    return checked.where("_fits").drop("_fits"), checked.where("NOT _fits").select("source_path")


def _is_date(s: Column, month_first: bool) -> Column:
    iso = s.rlike(ISO_DATE) & F.try_to_date(s, "yyyy-MM-dd").isNotNull()
    if not month_first:
        return iso
    return iso | (s.rlike(MDY_DATE) & F.try_to_date(s, "M/d/yyyy").isNotNull())


def _to_date(s: Column, month_first: bool) -> Column:
    iso = F.try_to_date(s, "yyyy-MM-dd")
    return F.coalesce(iso, F.try_to_date(s, "M/d/yyyy")) if month_first else iso


def infer_types(rows: DataFrame, names: list[str], month_first_dates: bool = False) -> list[tuple[str, str]]:
    """Infer a type per text column: the first of date, bigint, double that fits every value.

    Nulls do not count.  Integers and numbers must not have leading zeros, so
    codes such as ``01001`` stay text.  One aggregation pass over all rows.
    """
    aggs = []
    for name in names:
        s = F.col(name)
        aggs += [
            F.bool_and(s.isNull() | _is_date(s, month_first_dates)).alias(f"{name}__date"),
            F.bool_and(s.isNull() | (s.rlike(INTEGER) & s.try_cast("bigint").isNotNull())).alias(f"{name}__bigint"),
            F.bool_and(s.isNull() | (s.rlike(NUMBER) & s.try_cast("double").isNotNull())).alias(f"{name}__double"),
        ]
    if not aggs:
        return []
    flags = rows.agg(*aggs).collect()[0]
    out = []
    for name in names:
        kind = "string"
        for candidate in ("date", "bigint", "double"):
            if flags[f"{name}__{candidate}"] is not False:
                kind = candidate
                break
        out.append((name, kind))
    return out


def apply_types(rows: DataFrame, types: list[tuple[str, str]], month_first_dates: bool = False) -> DataFrame:
    """Cast text columns to inferred types (keeping any other columns first)."""
    typed = {name for name, _ in types}
    keep = [c for c in rows.columns if c not in typed]
    cols = []
    for name, kind in types:
        s = F.col(name)
        if kind == "date":
            cols.append(_to_date(s, month_first_dates).alias(name))
        elif kind == "string":
            cols.append(s.alias(name))
        else:
            cols.append(s.cast(kind).alias(name))
    return rows.select(*keep, *cols)
