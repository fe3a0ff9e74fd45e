import json
import os

import pytest
from pyspark.sql import functions as F

from wardline.plans.documents import compact_documents, documents, identifiers, promote_identifier
from wardline.sinks.documents import write_named_documents

# Documents below are made up for the test.
DOCS = [
    (1, '{"id":"a","identifier":[{"system":"s1","value":"v1"},{"value":"v2"}]}'),
    (2, '{"id":"b","identifier":[]}'),
    (3, '{"id":"c"}'),
    (4, '{"id":"d","identifier":null}'),
    (5, '{"id":"e","identifier":{"value":"obj"}}'),
    (6, '{"id":"f","identifier":[{"system":null,"value":"q\\"t\\n\\tx"}],"id":"g"}'),
]


def loaded(spark):
    return spark.createDataFrame(DOCS, "fhir_id long, text string").select(
        "fhir_id", F.try_parse_json("text").alias("data")
    )


def test_identifier_rows_and_rejections(spark):
    rows, rejected = identifiers(loaded(spark))
    got = sorted(map(tuple, rows.collect()))
    assert got == [
        (1, 0, '"v1"', '"s1"'),
        (1, 1, '"v2"', None),
        (6, 0, '"q\\"t\\n\\tx"', "null"),
    ]
    assert [r.fhir_id for r in rejected.collect()] == [5]


def test_promote_first_element(spark):
    got = {r.fhir_id: (r.id, r.system) for r in promote_identifier(loaded(spark)).collect()}
    assert got[1] == ('"v1"', '"s1"')
    assert got[2] == (None, None) and got[3] == (None, None) and got[5] == (None, None)


def test_documents_flag_invalid_and_last_key_wins(spark):
    files = spark.createDataFrame(
        [("ok.json", '{\n  "id": "x",\n  "id": "y"\n}\n'), ("cut.json", '{"id": '), ("num.json", '{"id": 5}')],
        "source_path string, text string",
    )
    got = {r.source_path: (r.valid, r.resource_id) for r in documents(files).collect()}
    assert got == {"ok.json": (True, "y"), "cut.json": (False, None), "num.json": (True, None)}


def _landing(path, kind):
    import pyarrow.parquet as pq

    return [r for r in pq.read_table(f"{path}/landing_files.parquet").to_pylist() if r["kind"] == kind]


def test_text_lines_match_python_decoding(spark, odd_dir):
    from wardline.plans.documents import fhir_text_load_encoded

    want = []
    for f in _landing(odd_dir, "fhir_pretty"):
        text = f["content"].decode(f["encoding"])
        lines = text[:-1].split("\n") if text.endswith("\n") else text.split("\n")
        want += [(f["path"], i + 1, line) for i, line in enumerate(lines)]
    got = [tuple(r) for r in fhir_text_load_encoded(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)


def test_compacted_documents_equal_the_originals(spark, odd_dir):
    import json

    from wardline.plans.documents import json_compact

    originals = {}
    for f in _landing(odd_dir, "fhir_pretty"):
        try:
            originals[f["path"]] = json.loads(f["content"].decode(f["encoding"]))
        except ValueError:
            pass
    got = {r.source_path: r.line for r in json_compact(spark, odd_dir).collect()}
    assert set(got) == set(originals)
    for path, line in got.items():
        assert "\n" not in line and "\r" not in line and "\t" not in line
        assert json.loads(line) == originals[path]


def test_line_documents_and_identifiers_match_python(spark, small_dir):
    import json
    import os

    from wardline.plans.documents import extract_identifiers, fhir_lines_load, promote_json_fields

    # The larger data set is the one whose line files are all or partly valid.
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    docs = []
    for f in sorted(_landing(folder, "fhir_lines"), key=lambda r: r["path"]):
        lines = [x for x in f["content"].decode("utf-8").split("\n") if x]
        try:
            parsed = [json.loads(x) for x in lines]
        except ValueError:
            continue
        docs += parsed
    loaded = fhir_lines_load(spark, folder).orderBy("fhir_id").collect()
    assert [r.fhir_id for r in loaded] == list(range(1, len(docs) + 1))
    assert [json.loads(r.data.toJson()) for r in loaded] == docs

    def text(v):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    want = []
    for i, d in enumerate(docs, start=1):
        ident = d.get("identifier")
        if isinstance(ident, list):
            for pos, el in enumerate(ident):
                want.append((i, pos, text(el["value"]) if "value" in el else None, text(el["system"]) if "system" in el else None))
    got = [tuple(r) for r in extract_identifiers(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    promoted = {r.fhir_id: (r.id, r.system) for r in promote_json_fields(spark, folder).collect()}
    first = {w[0]: (w[2], w[3]) for w in want if w[1] == 0}
    for fid in range(1, len(docs) + 1):
        assert promoted[fid] == first.get(fid, (None, None))


def test_each_document_is_a_file_under_its_own_name(spark, ws):
    # Made-up documents; names with blanks, signs and other alphabets are kept.
    texts = {"fhir/a b+c%20.json": '{\n "id": "x\\ty"\n}', "fhir/x/ф.json": '["é\\n"]', "top.json": "1", "bad.json": "{"}
    folder = ws.folder("compact")
    docs = documents(spark.createDataFrame(list(texts.items()), "source_path string, text string"))
    back = compact_documents(docs, folder, ws.table("rejected"))
    found = {os.path.relpath(os.path.join(at, name), folder) for at, _, names in os.walk(folder) for name in names if name[0] not in "._"}
    assert found == set(texts) - {"bad.json"} and os.path.exists(f"{folder}/_SUCCESS")
    assert {r.source_path: json.loads(r.line) for r in back.collect()} == {k: json.loads(texts[k]) for k in found}
    assert open(f"{folder}/fhir/x/ф.json", encoding="utf-8").read().count("\n") == 1
    assert [r.source_path for r in spark.table(ws.table("rejected")).collect()] == ["bad.json"]


@pytest.mark.parametrize("path", ["../up.json", "/root.json", "a//b", ""])
def test_documents_stay_inside_their_folder(spark, ws, path):
    rows = spark.createDataFrame([(path, "1")], "source_path string, line string")
    with pytest.raises(Exception, match="not a relative file path"):
        write_named_documents(rows, ws.folder("outside"))
