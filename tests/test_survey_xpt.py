import math

import numpy as np
import pytest

from wardline.plans.survey import STRAY_ZERO, clean_survey
from wardline.sources.xpt import ibm_to_ieee


def test_standard_and_strict_cleaning(spark):
    nan = float("nan")
    rows = [(1.0, 2.9, STRAY_ZERO), (2.0, -3.7, nan), (nan, STRAY_ZERO, 0.5)]
    df = spark.createDataFrame(rows, "resp_id double, code double, weight double")
    std = [tuple(r) for r in clean_survey(df, ["weight"]).orderBy("code").collect()]
    assert std == [(2, -3, 0.0), (None, 0, 0.5), (1, 2, 0.0)]
    strict = {r.code: r.weight for r in clean_survey(df, ["weight"], strict=True).collect()}
    assert strict[2] == 0.0 and strict[-3] is None and strict[0] == 0.5


def test_ibm_float_decoding():
    def ibm(sign, exponent, mantissa):
        word = (sign << 63) | (exponent << 56) | mantissa
        return np.frombuffer(word.to_bytes(8, "big"), dtype=np.uint8)

    raw = np.stack([
        ibm(0, 65, 0x10000000000000),  # 1.0
        ibm(1, 65, 0x10000000000000),  # -1.0
        ibm(0, 66, 0x64000000000000),  # 100.0
        ibm(0, 0, 0x10000000000000),  # 16 ** -65
        np.zeros(8, dtype=np.uint8),  # 0.0
        np.array([0x2E, 0, 0, 0, 0, 0, 0, 0], dtype=np.uint8),  # missing
    ])
    got = ibm_to_ieee(raw)
    assert list(got[:5]) == [1.0, -1.0, 100.0, STRAY_ZERO, 0.0]
    assert math.isnan(got[5])


def _ibm_bytes(values):
    out = []
    for x in values:
        if math.isnan(x):
            out.append(b"." + bytes(7))
        elif x == 0:
            out.append(bytes(8))
        else:
            m, e2 = math.frexp(abs(x))
            e16 = -((-e2) // 4)
            mant = int(math.ldexp(m, e2 - 4 * e16 + 56))
            out.append((((x < 0) << 63) | ((e16 + 64) << 56) | mant).to_bytes(8, "big"))
    return b"".join(out)


def _transport_file(columns, rows, text=()):
    # A minimal transport file built for the test; long names go to the labels.  Text columns are 8 bytes wide, too.
    def rec(text):
        return text.ljust(80).encode("ascii")

    head = b"".join([
        rec("HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!000000000000000000000000000000"),
        rec("SAS     SAS     SASLIB  9.4"), rec(""),
        rec("HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!000000000000000001600000000140"),
        rec("HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!000000000000000000000000000000"),
        rec("SAS     TEST"), rec(""),
        rec(f"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000{len(columns):04d}00000000000000000000"),
    ])
    names = b""
    for i, name in enumerate(columns):
        names += (
            (2 if name in text else 1).to_bytes(2, "big") + bytes(2) + (8).to_bytes(2, "big") + (i + 1).to_bytes(2, "big")
            + f"V{i}".ljust(8).encode() + name.ljust(40).encode() + bytes(28) + (8 * i).to_bytes(4, "big") + bytes(52)
        )
    names += b" " * (-len(names) % 80)
    body = b"".join(_ibm_bytes([v]) if isinstance(v, float) else v.encode("latin-1").ljust(8) for r in rows for v in r)
    body += b" " * (-len(body) % 80)
    return head + names + rec("HEADER RECORD*******OBS     HEADER RECORD!!!!!!!000000000000000000000000000000") + body


def test_transport_files_split_into_ranges_round_trip(spark, tmp_path):
    nan = float("nan")
    rows_a = [(1.0, 0.0, nan), (2.0, -3.25, STRAY_ZERO), (3.0, 1e10, 0.1)] * 3
    rows_b = [(10.0, 5.5, 7.0)]
    (tmp_path / "a.xpt").write_bytes(_transport_file(["resp_id", "weight", "ratio"], rows_a))
    (tmp_path / "b.xpt").write_bytes(_transport_file(["resp_id", "weight", "ratio"], rows_b))
    from wardline.sources.xpt import read_xpt

    df = read_xpt(spark, str(tmp_path), use_labels=True, rows_per_split=2)
    assert df.columns == ["source_path", "resp_id", "weight", "ratio"]
    assert df.rdd.getNumPartitions() >= 5
    got = sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r[1:]) for r in df.collect()),
        key=repr,
    )
    want = sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows_a + rows_b), key=repr
    )
    assert got == want


def test_planning_reads_one_header(spark, tmp_path, monkeypatch):
    from wardline.sources import xpt

    for name in "abcd":
        (tmp_path / f"{name}.xpt").write_bytes(_transport_file(["resp_id"], [(float(k),) for k in range(50)]))
    opened, header = [], xpt._header
    monkeypatch.setattr(xpt, "_header", lambda path: opened.append(path) or header(path))
    reader = xpt.TransportFileSource({"path": str(tmp_path), "rows_per_split": "20"}).reader(None)
    assert len(reader.partitions()) >= 12 and len(opened) == 1


def test_text_columns_and_other_layouts(spark, tmp_path):
    from wardline.sources.xpt import read_xpt

    rows = [("Zo\u00eb", 1.0), ("", 2.0), (" a b ", 3.0), ("12345678", 4.0)]
    (tmp_path / "a.xpt").write_bytes(_transport_file(["name", "x"], rows, text=("name",)))
    got = read_xpt(spark, str(tmp_path), use_labels=True).orderBy("x").collect()
    assert [r.name for r in got] == ["Zo\u00eb", "", " a b", "12345678"]
    (tmp_path / "b.xpt").write_bytes(_transport_file(["name", "x", "y"], [("a", 1.0, 2.0)], text=("name",)))
    with pytest.raises(Exception, match="differ from those"):
        read_xpt(spark, str(tmp_path), use_labels=True).collect()
