import collections
import random
import re

from pyspark.sql import functions as F

from wardline.llm.personal_data import BASE_KINDS, find_personal_data, redact
from wardline.llm.quality_rules import quality_verdicts

WORD = r"[^\x20\x09-\x0D]+"
# Numbers and addresses below are made up for the tests; the card number is a public test number.
TEXTS = {
    1: "a@b.c_w@q.r x@y.z", 2: None, 3: "", 4: "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255", 5: "4111 1111 1111 1111 5",
    6: "\u00e9+1 (800) 555-1212 +49 12", 7: "9" * 5000 + " 4111-1111-1111-1111", 8: "a" * 30000, 9: "1 4111 1111 1111 1111",
    10: "a b c a b c a b c", 11: "x GB82 WEST 1234 5698 7654 32 y 4111111111111111", 12: "+" * 50 + "1.2.3.4+5 555.666.7777-1.2.3.4",
    13: "line one\nline one\n\n \nLine one\nline one", 14: "\U0001f600 a@b.co \U0001f600 10.0.0.1", 15: "word " * 20000,
}
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        doubled = [int(x) if k % 2 == 0 else sum(divmod(2 * int(x), 10)) for k, x in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_spans_match_plain_search(spark):
    rows = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").withColumn("kind", F.lit("clash"))
    for x in find_personal_data(rows).collect():
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, x.text or "") if _valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in x.spans if s.kind in BASE_KINDS] == want, x.doc_id
    clean = {x.doc_id: x.text for x in redact(find_personal_data(rows)).collect()}
    assert clean[2] is None and clean[3] == "" and clean[8] == TEXTS[8]
    assert clean[11] == "x <iban> y <card>" and clean[14] == "\U0001f600 <email> \U0001f600 <ip>"
    assert find_personal_data(rows.limit(0)).collect() == []
    named = rows.withColumn("spans", F.lit("clash"))
    assert redact(find_personal_data(named)).count() == len(TEXTS)
    assert redact(find_personal_data(named, spans="found"), spans="found").where("spans = 'clash'").count() == len(TEXTS)


def test_quality_measures_match_plain_counts(spark):
    rows = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    for x in quality_verdicts(rows).collect():
        text = TEXTS[x.doc_id] or ""
        words = re.findall(WORD, text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == want, x.doc_id
        assert x.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_quality_rules_reject_symbols_and_keep_prose(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choice("aeinorst") for _ in range(r.randrange(3, 9)))
    prose = [(k, " ".join(f"the {word()} of {word()}, and {word()}." for _ in range(30)), "en") for k in range(60)]
    noise = [(100 + k, " ".join(f"{word()}*** &&&{word()}" for _ in range(80)), "en") for k in range(3)]
    kept = {x.doc_id: x.kept for x in quality_verdicts(spark.createDataFrame(prose + noise, "doc_id long, text string, lang string")).collect()}
    assert all(kept[k] for k, *_ in prose) and not any(kept[k] for k, *_ in noise)


def test_texts_without_listed_words_are_judged_by_characters(spark):
    r = random.Random(8)
    word = lambda: "".join(r.choice("aeinorst") for _ in range(r.randrange(3, 9)))
    # Made-up prose in a listed and in another language, and noise without listed words.
    prose = lambda a, b, c: " ".join(f"{a} {word()} {b} {word()}, {c} {word()}." for _ in range(40))
    rows = [(k, prose("the", "of", "and"), "en") for k in range(40)] + [(100 + k, prose("nie", "jest", "oraz"), "pl") for k in range(30)]
    rows += [(200, prose("nie", "jest", "oraz"), None), (201, " ".join(f"{word()}*** &&&{word()}" for _ in range(80)), "pl"), (202, None, "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("windows", F.lit("clash"))
    found = {x.doc_id: x for x in quality_verdicts(table).collect()}
    assert all(found[k].kept for k, *_ in rows[:71]) and found[100].word_distance is None and found[0].word_distance < 0.5
    assert not found[201].kept and not found[202].kept
    assert quality_verdicts(table.limit(0)).collect() == []
