"""Patient JSON documents: loading, compacting, exploding and promoting fields.

Documents arrive pretty-printed (one per file, UTF-8 or windows-1251) or
compact (one per line).  They are parsed into Spark's VARIANT type; an object
that repeats a key keeps its last value.  Field values taken out of a document
stay JSON text, so string values keep their double quotes, a missing member is
SQL null and a JSON null is the text ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.sequence import sequential_ids
from wardline.operators.skew import join_grouped
from wardline.session import Workspace, configure
from wardline.sinks.documents import write_named_documents
from wardline.sinks.tables import replace_table, swap_in
from wardline.sources.landing import landed_files, text_lines, with_text
from wardline.sources.tables import read_table

# The identifier system of the hospital's medical record numbers.
RECORD_NUMBER_SYSTEM = "urn:example:mrn"


def parse_document(text: Column) -> Column:
    """The parsed JSON value of a text, or null when it is not one JSON value."""
    # The parser ignores what follows the first value; inside brackets it can't.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = listed.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    alone &= F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_parse_json(text))


def json_member(doc: Column, path: str) -> Column:
    """A member as JSON text (quotes kept); null when absent, ``null`` for a JSON null."""
    return F.to_json(F.variant_get(doc, path, "variant"))


# --- pretty-printed files ----------------------------------------------------


def document_lines(files: DataFrame) -> DataFrame:
    """One row per line of each decoded file: source_path, line_no (from 1), data."""
    exploded = files.select("source_path", F.posexplode(text_lines(F.col("text"))).alias("pos", "data"))
    return exploded.select("source_path", (F.col("pos") + 1).cast("int").alias("line_no"), "data")


def documents(files: DataFrame) -> DataFrame:
    """One row per file: whether it is valid JSON, its top-level id and the parsed document."""
    configure(files.sparkSession)
    parsed = files.select("source_path", parse_document(F.col("text")).alias("document"))
    id_value = F.variant_get(F.col("document"), "$.id", "variant")
    resource_id = F.when(
        F.schema_of_variant(id_value) == F.lit("STRING"), F.variant_get(F.col("document"), "$.id", "string")
    )
    return parsed.select(
        "source_path",
        F.col("document").isNotNull().alias("valid"),
        resource_id.alias("resource_id"),
        "document",
    )


def compact_documents(docs: DataFrame, folder: str, rejected_table: str) -> DataFrame:
    """Write each valid document as one single-line JSON file under its own path in ``folder``.

    ``folder`` must not exist yet.  Invalid documents are listed in
    ``rejected_table``.  Returns (source_path, line) read back from the written
    files.
    """
    replace_table(docs.where(~F.col("valid")).select("source_path"), rejected_table)
    lines = docs.where(F.col("valid")).select("source_path", F.to_json("document").alias("line"))
    return write_named_documents(lines, folder)


# --- one document per line -----------------------------------------------------


def load_document_lines(files: DataFrame, table: str, rejected_table: str) -> DataFrame:
    """Load one-document-per-line files with gap-free serial ids, all or nothing per file.

    A file with any line that is not valid JSON, an empty one included, loads nothing and
    its path goes to ``rejected_table``.  Accepted lines are numbered in order
    of path, then line; ``id`` and ``system`` start as null text.
    """
    configure(files.sparkSession)
    lines = text_lines(F.col("text"))
    checked = files.select(
        "source_path",
        "text",
        F.coalesce(
            F.col("text").isNotNull() & F.forall(lines, lambda s: parse_document(s).isNotNull()), F.lit(False)
        ).alias("accepted"),
    )
    replace_table(checked.where(~F.col("accepted")).select("source_path"), rejected_table)
    accepted = checked.where(F.col("accepted")).select(
        "source_path", F.posexplode(text_lines(F.col("text"))).alias("pos", "line")
    )
    numbered = sequential_ids(
        accepted, [F.col("source_path"), F.col("pos")], id_col="fhir_id"
    )
    rows = numbered.select(
        "fhir_id",
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("system"),
        parse_document(F.col("line")).alias("data"),
    )
    return replace_table(rows, table)


def identifiers(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per element of each document's top-level identifier array.

    Returns ``(rows, rejected)``: rows of (fhir_id, pos, value, system) and
    the fhir_id of documents whose identifier is present but not an array.
    A missing identifier, a JSON null or an empty array gives no rows.
    """
    ident = F.variant_get(F.col("data"), "$.identifier", "variant")
    as_array = F.try_variant_get(ident, "$", "array<variant>")
    tagged = docs.select(
        "fhir_id",
        as_array.alias("elements"),
        (ident.isNotNull() & ~F.is_variant_null(ident) & as_array.isNull()).alias("not_array"),
    )
    rejected = tagged.where(F.col("not_array")).select("fhir_id")
    rows = tagged.select("fhir_id", F.posexplode("elements").alias("pos", "element")).select(
        "fhir_id",
        F.col("pos").cast("int").alias("pos"),
        json_member(F.col("element"), "$.value").alias("value"),
        json_member(F.col("element"), "$.system").alias("system"),
    )
    return rows, rejected


def promote_identifier(docs: DataFrame) -> DataFrame:
    """Set id and system from the identifier element at position 0 (both from that element)."""
    return docs.select(
        "fhir_id",
        json_member(F.col("data"), "$.identifier[0].value").alias("id"),
        json_member(F.col("data"), "$.identifier[0].system").alias("system"),
        "data",
    )


# --- documents and patients ------------------------------------------------------


def document_numbers(pretty: DataFrame, lines: DataFrame, number_system: str) -> DataFrame:
    """Every delivered document with its patient's number in ``number_system``.

    ``pretty`` files hold one document, ``lines`` files one on each line.
    Columns: file_id, source_path, line (from 1), valid, and mrn: the value of
    the first identifier of that system, null without one.  A single identifier
    object counts like a list of one.
    """
    configure(pretty.sparkSession)
    one_each = pretty.select("file_id", "source_path", F.lit(1).alias("line"), "text")
    of_lines = lines.select("file_id", "source_path", F.posexplode_outer(text_lines(F.col("text"))).alias("pos", "text"))
    of_lines = of_lines.select("file_id", "source_path", (F.coalesce("pos", F.lit(0)) + 1).alias("line"), "text")
    parsed = one_each.unionByName(of_lines).select(
        "file_id", "source_path", "line", parse_document(F.col("text")).alias("document")
    )
    given = F.variant_get("document", "$.identifier", "variant")
    listed = F.coalesce(F.try_variant_get(given, "$", "array<variant>"), F.array(given))
    wanted = F.filter(listed, lambda i: F.try_variant_get(i, "$.system", "string") == F.lit(number_system))
    return parsed.select(
        "file_id",
        "source_path",
        "line",
        F.col("document").isNotNull().alias("valid"),
        F.try_variant_get(F.get(wanted, F.lit(0)), "$.value", "string").alias("mrn"),
    )


def match_patients(numbered: DataFrame, patients: DataFrame) -> DataFrame:
    """The patient of each document: matched, ambiguous, unknown, or no_mrn without a number.

    The smallest and the largest patient_id of a number tell whether it has
    several, so numbers shared by very many rows cost no more than others.
    """
    candidates = (
        patients.where(F.col("mrn").isNotNull() & F.col("patient_id").isNotNull())
        .groupBy("mrn")
        .agg(F.min("patient_id").alias("least"), F.max("patient_id").alias("most"))
    )
    outcome = (
        F.when(F.col("mrn").isNull(), "no_mrn")
        .when(F.col("least").isNull(), "unknown")
        .when(F.col("least") == F.col("most"), "matched")
        .otherwise("ambiguous")
    )
    return join_grouped(numbered, candidates, ["mrn"], "left").select(
        "file_id",
        "line",
        "mrn",
        outcome.alias("outcome"),
        F.when(F.col("least") == F.col("most"), F.col("least")).alias("patient_id"),
    )


# --- jobs ------------------------------------------------------------------------


def _pretty(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return with_text(landed_files(spark, source_dir, "fhir_pretty"))


def _load_lines(spark: SparkSession, source_dir: str, ws: Workspace) -> DataFrame:
    files = with_text(landed_files(spark, source_dir, "fhir_lines"))
    return load_document_lines(files, ws.table("fhir"), ws.table("rejected_files"))


def fhir_text_load_encoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pretty-printed document files as decoded text lines (documents span rows)."""
    return document_lines(_pretty(spark, source_dir))


def fhir_documents_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One parsed document per pretty-printed file, invalid files flagged."""
    return documents(_pretty(spark, source_dir))


def json_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite each valid pretty-printed document as a one-line file; list invalid ones."""
    docs = documents(_pretty(spark, source_dir))
    ws = Workspace.fresh(spark, "fhir")
    return compact_documents(docs, ws.folder("fhir_compact"), ws.table("rejected_files"))


def fhir_lines_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one-document-per-line files with gap-free serial ids."""
    configure(spark)
    return _load_lines(spark, source_dir, Workspace.fresh(spark, "fhir"))


def extract_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per identifier of each loaded document; non-array identifiers are recorded."""
    configure(spark)
    ws = Workspace.fresh(spark, "fhir")
    rows, rejected = identifiers(_load_lines(spark, source_dir, ws))
    replace_table(rejected, ws.table("rejected_documents"))
    return rows


def patient_document_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link every delivered document to a hospital patient; list those that are not valid."""
    configure(spark)
    ws = Workspace.fresh(spark, "fhir")
    pretty, lines = (with_text(landed_files(spark, source_dir, kind)) for kind in ("fhir_pretty", "fhir_lines"))
    # Stored, so that documents are parsed once for both results.
    found = replace_table(document_numbers(pretty, lines, RECORD_NUMBER_SYSTEM), ws.table("documents"))
    replace_table(found.where(~F.col("valid")).select("file_id", "source_path", "line"), ws.table("rejected_documents"))
    return match_patients(found.where("valid"), read_table(spark, source_dir, "patients"))


def promote_json_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill id and system of the loaded documents from their first identifier; replace the table."""
    configure(spark)
    ws = Workspace.fresh(spark, "fhir")
    table = ws.table("fhir")
    stored = _load_lines(spark, source_dir, ws)
    return swap_in(spark, table, promote_identifier(stored))
