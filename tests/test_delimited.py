import datetime as dt

from pyspark.sql import functions as F

from wardline.plans.loads import CASES_FIELDS, ILI_FIELDS
from wardline.sinks.delimited import export_delimited
from wardline.sources.delimited import infer_types, parse_strings, parse_typed, split_by_layout, split_records

CASES_HEADER = "date,county,state,fips,cases,deaths"


def files(spark, items):
    return spark.createDataFrame(items, "source_path string, text string")


def test_typed_load_accepts_dialect_and_rejects_whole_files(spark):
    # Made-up files, two of them deliberately broken (a bad count, a short line).
    good = CASES_HEADER + '\r\n2020-03-01," Pad, ""Q"" ",S,01001,5,\n2020-03-02,"line\nbreak",S,"",7,1\n'
    bad_value = CASES_HEADER + "\n2020-03-01,A,S,1,12a,0\n2020-03-02,B,S,2,3,0\n"
    bad_width = CASES_HEADER + "\n2020-03-01,A,S,1,3\n"
    rows, rejected = parse_typed(files(spark, [("g", good), ("v", bad_value), ("w", bad_width)]), CASES_FIELDS, ",")
    got = sorted(map(tuple, rows.collect()))
    assert got == [
        ("g", dt.date(2020, 3, 1), ' Pad, "Q" ', "S", "01001", 5, None),
        ("g", dt.date(2020, 3, 2), "line\nbreak", "S", "", 7, 1),
    ]
    assert sorted(r.source_path for r in rejected.collect()) == ["v", "w"]


def test_stray_quotes_reject_the_file(spark):
    # Made-up files: a quote that opens no field, or is never closed, hides where fields and lines end.
    good = "2020-03-02,\"two\n\"\"lines\"\"\",S,01001,1,2"
    bad = {
        "first field": 'x"2020-03-01,A,S,01001,1,2',
        "middle field": '2020-03-01,A "B" C,S,01001,1,2',
        "after a quoted field": '2020-03-01,"A" B,S,01001,1,2',
        "last field": '2020-03-01,A,S,01001,1,2"',
        "unclosed": '2020-03-01,"A,S,01001,1,2',
    }
    items = [(k, f"{CASES_HEADER}\n{good}\n{line}\n{good}") for k, line in bad.items()] + [("fine", f"{CASES_HEADER}\r\n{good}\r\n{good}")]
    rows, rejected = parse_typed(files(spark, items), CASES_FIELDS, ",")
    assert [(r.source_path, r.county) for r in rows.collect()] == [("fine", 'two\n"lines"')] * 2
    assert {r.source_path for r in rejected.collect()} == set(bad)
    kept, others = split_by_layout(files(spark, items), CASES_HEADER.split(","), ",")
    assert [r.source_path for r in kept.collect()] == ["fine"] and {r.source_path for r in others.collect()} == set(bad)
    tabs = "region\tweek\tweek_end_date\tcli\tili\n"
    items = [("stray", tabs + 'Z"\t2020-07\t3/7/2020\t\t1.5\n'), ("fine", tabs + '"a\tb"\t2020-07\t3/7/2020\t\t1.5\n')]
    rows, rejected = parse_typed(files(spark, items), ILI_FIELDS, "\t")
    assert [r.region for r in rows.collect()] == ["a\tb"] and [r.source_path for r in rejected.collect()] == ["stray"]


def test_records_make_up_the_whole_text(spark):
    texts = {"": [], "a": ["a"], "a\n": ["a"], "a\n\n": ["a", ""], "\n": [""], "a,\r\nb": ["a,", "b"], '"x"\r\n': ['"x"'], 'a"\nb': None, '"' + "q" * 200_000 + '""\n"': 1}
    got = files(spark, [(str(k), t) for k, t in enumerate(texts)]).select("text", split_records(F.col("text"), ",").alias("r")).collect()
    for r in got:
        assert (len(r.r) if texts[r.text] == 1 else r.r) == texts[r.text], r.text[:20]


def test_month_first_dates(spark):
    text = "region\tweek\tweek_end_date\tcli\tili\nZ\t2020-07\t3/7/2020\t\t1.5\n"
    rows, rejected = parse_typed(files(spark, [("i", text)]), ILI_FIELDS, "\t")
    assert rows.collect()[0].week_end_date == dt.date(2020, 3, 7)
    assert rows.collect()[0].cli is None and rejected.count() == 0


def test_inference_keeps_codes_as_text(spark):
    text = CASES_HEADER + "\n2020-03-01,A,S,01001,5,\n2020-03-02,B,S,02002,n/a,3\n"
    names = CASES_HEADER.split(",")
    types = dict(infer_types(parse_strings(files(spark, [("f", text)]), names, ","), names))
    assert types == {"date": "date", "county": "string", "state": "string", "fips": "string", "cases": "string", "deaths": "bigint"}


def test_export_round_trip_keeps_odd_values(spark, ws):
    # Made-up rows with awkward text for the round trip.
    rows = [
        (1, "00012345", None, "", dt.datetime(2020, 1, 1, 23, 59, 59, 999999)),
        (2, ' lead', 'say "hi"', "a,b", dt.datetime(2016, 2, 29)),
        (3, "trail ", "multi\nline", "tab\there", None),
    ]
    df = spark.createDataFrame(rows, "id long, code string, note string, extra string, ts timestamp_ntz")
    for sep, name in ((",", "csv"), ("\t", "tsv")):
        back = export_delimited(df, ws.folder(name), sep)
        assert sorted(map(tuple, back.collect())) == rows


def test_header_names_from_first_file(spark):
    from wardline.sources.delimited import header_names

    got = header_names(files(spark, [("b", "x,y\n1,2\n"), ("a", "date,county\r\n2020-01-01,A\n")]), ",")
    assert got == ["date", "county"]


def test_export_files_follow_the_dialect(spark, ws):
    import glob
    import os

    rows = [(1, " lead", "", None), (2, "a,b", 'q"t', "ok")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string").repartition(2)
    folder = ws.folder("dialect")
    export_delimited(df, folder, ",")
    text = ""
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        content = open(path).read()
        if content:
            assert content.startswith("id,a,b,c\n")
            text += content
    assert '1," lead","",\n' in text
    assert '2,"a,b","q""t",ok\n' in text
