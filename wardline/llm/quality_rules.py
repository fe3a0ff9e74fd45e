"""Quality rules: reject documents whose make-up is far from that of any language.

For every document two histograms are taken: its characters by class, and its most common
function words.  Each language's reference is the mean of these over all documents marked
as that language.  A document is rejected if its Jensen-Shannon distance to the nearest
reference is too large; texts below a minimum length are not judged on that histogram,
since few characters or words say little.  Nor is a text without any of the common words:
it may be in a language that the list doesn't cover, and its characters decide.  Documents that are too short or repeat
themselves are rejected before.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import shared_dir

BLANK = r"\x20\x09-\x0D"
# Character classes of the first histogram, besides blanks, non-ASCII bytes and the rest (mostly a-z).
CHARACTER_CLASSES = ("A-Z", "0-9", r".,;:'\"()?-", "!", "|", "#*$%&<>")
SYMBOLS = 4  # the classes from here on are symbols
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "for",
    "der", "die", "und", "den", "von", "zu",
    "le", "et", "les", "des", "un", "du",
    "de", "la", "que", "el", "los", "en",
)
MIN_CHARACTERS, MIN_WORDS = 200, 100
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.2, 0.75


def _repeated_words() -> Column:
    """Words inside three-word windows that occur twice or more, from the windows' hashes in `_windows`."""
    same_as_neighbour = "(k > 0 AND s[k - 1].h = x.h) OR (k < size(s) - 1 AND s[k + 1].h = x.h)"
    places = f"""transform(
        array(array_sort(transform(_windows, (h, i) -> struct(h AS h, i AS i)))),
        s -> array_sort(transform(filter(s, (x, k) -> {same_as_neighbour}), x -> x.i))
    )[0]"""
    # Each window adds the words that the one before doesn't cover.
    covered = f"aggregate({places}, struct(0L AS n, -3 AS last), (a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last), a -> a.n)"
    return F.expr(f"CASE WHEN size(array_distinct(_windows)) < size(_windows) THEN {covered} ELSE 0L END")


def _shares(counts: str) -> Column:
    """An array of counts divided by their sum; null if that is 0."""
    total = f"array(aggregate({counts}, 0D, (a, x) -> a + x))"
    return F.expr(f"transform({total}, n -> CASE WHEN n > 0 THEN transform({counts}, x -> x / n) END)[0]")


def quality_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Append the measures that the rules use to `documents`.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long), characters and
    common_words (array<double>: shares, null if there are none).  A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.withColumn("_text", whole).withColumn("_words", F.expr(rf"regexp_extract_all(_text, r'[^{BLANK}]+', 0)"))
    windows = "CASE WHEN size(_words) < 3 THEN array() ELSE transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"
    lines = rf"filter(split(_text, '\n'), x -> x RLIKE r'[^{BLANK}]')"
    rows = rows.withColumn("_windows", F.expr(windows)).withColumn("_lines", F.expr(lines))
    classes = [F.length(F.regexp_replace("_text", f"[^{c}]+", "")) for c in CHARACTER_CLASSES]
    common = ", ".join(f"'{w}'" for w in COMMON_WORDS)
    found = F.expr(f"array_join(filter(_words, w -> w IN ({common})), '  ')")
    rows = rows.withColumn("_found", F.concat(F.lit(" "), found, F.lit(" "))).withColumn("_classes", F.array(*classes))
    rows = rows.withColumn("_word_chars", F.length(F.array_join("_words", "")))
    times = [(F.length("_found") - F.length(F.replace("_found", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) for w in COMMON_WORDS]
    other = [F.length("_text") - F.col("_word_chars"), F.octet_length("_text") - F.length("_text")]
    rest = F.greatest(F.lit(0), F.col("_word_chars") - other[1] - F.expr("aggregate(_classes, 0, (a, x) -> a + x)"))
    rows = rows.withColumn("_characters", F.concat("_classes", F.array(*other, rest)).cast("array<double>")).withColumn("_common", F.array(*times))
    return rows.select(
        *documents.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.col("_word_chars").cast("long").alias("word_chars"),
        F.expr(f"bigint(aggregate(slice(_classes, {SYMBOLS + 1}, 9), 0, (a, x) -> a + x))").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words().alias("n_repeat_words"),
        _shares("_characters").alias("characters"),
        _shares("_common").alias("common_words"),
    )


def language_references(measures: DataFrame, language: str = "lang") -> list[tuple[list[float], list[float]]]:
    """Summed histograms of each language's documents, characters and common words; every document weighs the same."""
    sizes = {"characters": len(CHARACTER_CLASSES) + 3, "common_words": len(COMMON_WORDS)}
    sums = [F.sum(F.col(c)[k]).alias(f"{c}{k}") for c, n in sizes.items() for k in range(n)]
    rows = measures.where(F.col(language).isNotNull()).groupBy(language).agg(*sums).collect()
    return [tuple([r[f"{c}{k}"] or 0.0 for k in range(n)] for c, n in sizes.items()) for r in rows]


def jensen_shannon_distance(shares: str, reference: list[float]) -> Column:
    """Distance (0 to 1) of an array column of shares to a reference histogram; null if either is empty.

    It is the root of the entropy of their mean less their mean entropy.
    """
    total = sum(reference)
    if not total:
        return F.lit(None).cast("double")

    wanted = [x / total for x in reference]
    constant = -sum(w * math.log2(w) for w in wanted if w)
    halves = f"zip_with({shares}, array({', '.join(f'{w!r}D' for w in wanted)}), (p, w) -> (p + w) / 2)"
    between, own = (f"aggregate({parts}, 0D, (a, x) -> a - x * log2(x + 1e-300D))" for parts in (halves, shares))
    return F.expr(f"CASE WHEN {shares} IS NOT NULL THEN sqrt(greatest(0D, {between} - ({own} + {constant!r}D) / 2)) END")


def judge_quality(measures: DataFrame, references: list[tuple[list[float], list[float]]]) -> DataFrame:
    """Append base_failed, character_distance, word_distance (to the nearest reference) and kept.

    base_failed: under 50 words, or more than half of them in repeated three-word windows.
    Without references nothing is rejected for its distance.
    """

    def nearest(column: str, place: int) -> Column:
        found = [jensen_shannon_distance(column, r[place]) for r in references]
        return F.array_min(F.array(*found)) if found else F.lit(None).cast("double")

    rows = measures.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    rows = rows.withColumn("character_distance", nearest("characters", 0)).withColumn("word_distance", nearest("common_words", 1))
    strange = (F.col("word_chars") >= MIN_CHARACTERS) & (F.coalesce("character_distance", F.lit(0.0)) > MAX_CHARACTER_DISTANCE)
    strange |= (F.col("n_words") >= MIN_WORDS) & (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    return rows.withColumn("kept", ~F.col("base_failed") & ~strange)


def quality_verdicts(documents: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """The measures and verdict of each document: one row for each input row, repeated ids included."""
    shared_dir(documents.sparkSession)
    measures = quality_measures(documents.select(id, F.col(text).alias("text"), F.col(language).alias("lang"))).drop("text").checkpoint()
    # Documents far from every first reference would blur the final ones.
    first = judge_quality(measures, language_references(measures))
    return judge_quality(measures, language_references(first.where("kept")))


def corpus_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document of the documents table."""
    verdicts = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
    return verdicts.drop("lang", "characters", "common_words")
