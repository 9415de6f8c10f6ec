"""Column functions: the key hash, URL parts, integer text and dates."""

from __future__ import annotations

import random
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickfold.functions import dates, urls
from clickfold.functions.fingerprint import abs_farm_fingerprint, fingerprint64_arrow, fingerprint64_text
from clickfold.functions.text import normalize_text
from clickfold.operators.pivot import parse_integer_text


def _texts():
    rng = random.Random(5)
    alphabet = string.printable + "éãçß中文🙂"
    out = ["", "a", "ab", "abc", "abcd", "é|b", "(direct)|(none)|(not set)"]
    for n in list(range(0, 140)) + [191, 192, 193, 255, 256, 257, 1000, 4097]:
        out.append("".join(rng.choice(alphabet) for _ in range(n)))
    return out


def test_fingerprint_matches_guava(spark):
    hashing = spark.sparkContext._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    for t in _texts():
        expected = hashing.hashBytes(bytearray(t.encode("utf-8"))).asLong()
        assert fingerprint64_text(t) == expected, (len(t), t[:20])


def test_fingerprint_published_values():
    # FARM_FINGERPRINT of these concatenations as given in public SQL documentation.
    assert fingerprint64_text("1footrue") == -1541654101129638711
    assert fingerprint64_text("2applefalse") == 2794438866806483259
    assert fingerprint64_text("3true") == -4880158226897771312


def test_fingerprint_arrow_nulls_and_slices():
    arr = pa.array(["x", None, "yy", "a" * 70])
    sliced = arr.slice(1, 3)
    got = fingerprint64_arrow(sliced).to_pylist()
    assert got == [None, fingerprint64_text("yy"), fingerprint64_text("a" * 70)]


def test_abs_fingerprint_column(spark):
    df = spark.createDataFrame([("page_view",), (None,)], "t string")
    got = [r[0] for r in df.select(abs_farm_fingerprint("t")).collect()]
    assert got == [abs(fingerprint64_text("page_view")), None]


URL_CASES = [
    ("https://a.example/x?u=1#f", "a.example", "https://a.example/x", "/x?u=1#f"),
    ("https://a.example", "a.example", "https://a.example", None),
    ("https://a.example?x=1", "a.example?x=1", "https://a.example", None),
    ("https://a.example:8080/x#f", "a.example:8080", "https://a.example:8080/x#f", "/x#f"),
    ("HTTPS://a.example/x", None, "HTTPS://a.example/x", None),
    ("app://r?to=https://b.example/y", None, "app://r", "/y"),
    ("http:///x", None, "http:///x", None),
    ("", None, "", None),
    (None, None, None, None),
]


def test_url_parts(spark):
    df = spark.createDataFrame([(u,) for u, *_ in URL_CASES], "u string")
    got = df.select("u", urls.url_host("u"), urls.url_clean("u"), urls.url_path("u")).collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in URL_CASES]


def test_integer_text(spark):
    cases = [
        (" 12 ", 12),
        ("+5", 5),
        ("-7", -7),
        ("007", 7),
        ("12.0", None),
        ("1e3", None),
        ("0x1F", None),
        ("", None),
        ("n/a", None),
        ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_integer_text(F.col("s"))).collect()]
    assert got == [v for _, v in cases]


def test_dates(spark):
    df = spark.createDataFrame(
        [("20240101", 1704153600000000), ("20240229", 1704153600000000), ("20240230", 0), ("2024-01-01", 0), (None, None)],
        "d string, ts long",
    )
    got = df.select(
        dates.is_yyyymmdd("d"), dates.parse_yyyymmdd("d"), dates.reporting_date("ts"), dates.utc_date("ts")
    ).collect()
    assert [r[0] for r in got] == [True, True, False, False, False]
    assert str(got[0][1]) == "2024-01-01" and got[2][1] is None
    # 2024-01-02 00:00 UTC is still 2024-01-01 at UTC-3.
    assert str(got[0][2]) == "2024-01-01" and str(got[0][3]) == "2024-01-02"
    with pytest.raises(Exception):
        df.select(dates.parse_yyyymmdd_strict("d")).collect()


def test_normalize_text():
    assert normalize_text("  Café LTDA ") == "café ltda"
    assert normalize_text("CAFÉ LTDA") == normalize_text("café ltda")
    assert normalize_text("Cafe\u0301 Ltda") == "café ltda"
    assert normalize_text(None) is None


def test_kth_smallest_matches_sorting(spark):
    from clickfold.operators.selection import kth_smallest

    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [(f"g{i}", float(rng.random())) for i in range(40) for _ in range(rng.randint(1, 7))]
    rows += [("hot", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    wanted = [(g, k) for g, vs in groups.items() for k in {1, (len(vs) + 1) // 2, len(vs)}]
    ranks = spark.createDataFrame(wanted, "g string, k long")
    got = {(r.g, r.k): r.v for r in kth_smallest(df, "g", "v", ranks, partitions=7).collect()}
    assert got == {(g, k): sorted(groups[g])[k - 1] for g, k in wanted}
