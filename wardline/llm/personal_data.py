"""Find and redact personal data with patterns, checksums and context words.

A pattern proposes spans of each kind, a validator confirms them (number ranges, the Luhn
checksum, the mod-97 checksum), and words nearby raise or lower the score.  Positions come
from the lengths of what lies between the matches, so all of it runs as DataFrame
expressions.  The patterns are written with possessive repeats and a check that a match
starts its run of characters, so long runs take linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIGITS = "regexp_replace(m, '[^0-9]', '')"
# Doubling every second digit from the right: what each doubled digit adds.
LUHN = f"""aggregate(split(reverse({DIGITS}), ''), struct(0 AS sum, 0 AS k), (a, d) ->
    struct(a.sum + CASE WHEN a.k % 2 = 0 THEN int(d) ELSE int(substr('0246813579', int(d) + 1, 1)) END AS sum, a.k + 1 AS k), a -> a.sum % 10 = 0)"""
MOD_97 = """aggregate(split(concat(substr(replace(m, ' ', ''), 5), substr(replace(m, ' ', ''), 1, 4)), ''), 0, (a, c) ->
    CASE WHEN c <= '9' THEN (a * 10 + int(c)) % 97 ELSE (a * 100 + ascii(c) - 55) % 97 END, a -> a = 1)"""


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, the check of a match `m`, its score, and words that raise it."""

    name: str
    pattern: str
    valid: str
    score: float
    context: str
    least: float = 0.0


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", "forall(split(m, '[.]'), p -> length(ltrim('0', p)) < 4 AND int(concat('0', right(ltrim('0', p), 3))) <= 255)", 0.7, "ip|address|server|host"),
    Kind("card", r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){15,}+", f"length({DIGITS}) BETWEEN 16 AND 19 AND {LUHN}", 0.8, "card|credit|visa|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({DIGITS}) BETWEEN 8 AND 15", 0.6, "phone|tel|call|fax|mobile"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", MOD_97, 0.8, "iban|account|bank|konto|compte|cuenta", 0.5),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "m NOT RLIKE '^(000|666|9)|-00-|-0000$'", 0.4, "ssn|social|security", 0.5),
)
BASE_KINDS = ("email", "ip", "card", "phone")
NEAR = 40


def _spans(kind: Kind) -> Column:
    """Confirmed spans of one kind, from its matches and what lies between them."""
    step = "struct(a.at + length(_gaps[k]) + length(x) AS at, concat(a.out, array(struct(x AS m, a.at + length(_gaps[k]) AS start))) AS out, a.k + 1 AS k)"
    start = "struct(0 AS at, cast(array() AS array<struct<m:string,start:int>>) AS out, 0 AS k)"
    # Bound through one-element arrays: the gaps are cut once and not once for each match.
    placed = f"transform(array(split(_text, r'{kind.pattern}', -1)), _gaps -> aggregate(_found, {start}, (a, x) -> {step.replace('[k]', '[a.k]')}, a -> a.out))[0]"
    checked = f"filter({placed}, s -> transform(array(s.m), m -> {kind.valid})[0])"
    near = f"substr(_text, greatest(1, s.start + 1 - {NEAR}), least(s.start, {NEAR}))"
    score = f"{kind.score} + CASE WHEN lower({near}) RLIKE '{kind.context}' THEN 0.1 WHEN {near} RLIKE '[=#\"]\\\\s*$' THEN -0.2 ELSE 0 END"
    scored = f"transform({checked}, s -> struct('{kind.name}' AS kind, s.start AS start, s.start + length(s.m) AS end, double({score}) AS score))"
    if kind.least:
        scored = f"filter({scored}, s -> s.score >= {kind.least})"
    return F.expr(f"CASE WHEN size(_found) > 0 THEN {scored} ELSE cast(array() AS array<struct<kind:string,start:int,end:int,score:double>>) END")


def find_personal_data(documents: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Append column `spans`, in place of one of that name: array of (kind, start, end, score), by kind as in KINDS and then start.

    start and end count code points from 0, end exclusive.  Spans of one kind don't
    overlap; spans of different kinds may.  A null text has none.
    """
    rows = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    for kind in KINDS:
        rows = rows.withColumn("_found", F.expr(f"regexp_extract_all(_text, r'{kind.pattern}', 0)")).withColumn(f"_{kind.name}", _spans(kind))
    return rows.select(*(c for c in documents.columns if c != spans), F.concat(*(f"_{k.name}" for k in KINDS)).alias(spans))


def redact(documents: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace every span of personal data in `text` by its kind in angle brackets; `spans` is dropped.

    Overlapping spans are replaced together, under the kind of the first.
    """
    step = f"""CASE WHEN s.start >= a.at
        THEN struct(concat(a.out, substr({text}, a.at + 1, s.start - a.at), '<', s.kind, '>') AS out, s.end AS at)
        ELSE struct(a.out AS out, greatest(a.at, s.end) AS at) END"""
    ordered = f"array_sort(transform({spans}, s -> struct(s.start AS start, -s.end AS last, s.end AS end, s.kind AS kind)))"
    clean = f"aggregate({ordered}, struct('' AS out, 0 AS at), (a, s) -> {step}, a -> concat(a.out, substr({text}, a.at + 1)))"
    return documents.withColumn(text, F.expr(f"CASE WHEN size({spans}) > 0 THEN {clean} ELSE {text} END")).drop(spans)


def _listed(kinds: str) -> str:
    return f"array_join(transform(filter(spans, s -> s.kind IN {kinds}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document of the documents table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents).select("doc_id", "spans")
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in BASE_KINDS]
    everything = str(tuple(k.name for k in KINDS))
    return found.select("doc_id", *counts, F.sha2(F.expr(_listed(str(BASE_KINDS))), 256).alias("base_sha256"), F.expr(_listed(everything)).alias("spans"))
