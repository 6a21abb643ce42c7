"""Column functions on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from docsync.functions.ids import strict_int, strict_int_or_fail
from docsync.functions.json import ORDER_FIELDS, with_json_fields
from docsync.functions.time import created_at_instant, format_gmt, iso_gmt_text, processing_time
from docsync.functions.types import document_body, normalize_types
from docsync.sources.messages import topic_matches, utf8_text


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize(
    "payload,expected",
    [
        ('{"a":123}', "123"),
        ('{"a":"123"}', "123"),
        ('{"a":null}', None),
        ("{}", None),
        ('{"A":1}', None),
        ('{"a":"null"}', "null"),
        ('{"a":""}', ""),
        ('{"a":1.50}', "1.5"),
        ('{"a":1e2}', "100.0"),
        ('{"a":true}', "true"),
        ('{"a":{"x": [1, 2]}}', '{"x":[1,2]}'),
        ('[{"a":1}]', None),
        ('{"a":1', None),
        ('{"a":007}', None),
        ("", None),
        (None, None),
        ('{"a":1,"a":2}', "2"),
        ('{"a":1,"a":null}', "1"),
        ('{"a":null,"a":null}', None),
        ('{"a":null,"a":{"b":1,"b":null}}', '{"b":1,"b":null}'),
        ('{"a":1} x', "1"),
        ('{"a":"q\\"uote"}', 'q"uote'),
    ],
)
def test_json_field_text(spark, payload, expected):
    df = with_json_fields(one_col(spark, [payload]), "v", ["a"])
    assert df.collect()[0]["a"] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12", 12), ("+12", 12), ("-12", -12), ("007", 7),
        ("2147483647", 2147483647), ("-2147483648", -2147483648),
        ("2147483648", None), ("abc", None), ("", None),
        (" 12", None), ("12 ", None), ("12\n", None),
        ("1.0", None), ("1e2", None), ("1_0", None), ("0x1F", None),
        ("١٢", None), (None, None),
    ],
)
def test_strict_int(spark, text, expected):
    assert one_col(spark, [text]).select(strict_int(F.col("v"))).collect()[0][0] == expected


def test_fail_mode_raises_only_under_guard(spark):
    df = spark.createDataFrame([("x", False), ("7", True)], "v string, g boolean")
    assert [r[0] for r in df.select(strict_int_or_fail(F.col("v"), F.col("g"))).collect()] == [None, 7]
    with pytest.raises(Exception, match="not a 32-bit integer"):
        one_col(spark, ["x"]).select(strict_int_or_fail(F.col("v"), F.lit(True))).collect()


@pytest.mark.parametrize(
    "value,expected",
    [
        ("2021-06-25 16:16:00", "2021-06-25T16:16:00Z[GMT]"),
        ("2021-06-25 16:16:10.5", "2021-06-25T16:16:10.5Z[GMT]"),
        ("2021-06-25 16:16:01.120", "2021-06-25T16:16:01.12Z[GMT]"),
        ("2021-06-25 16:16:01.001", "2021-06-25T16:16:01.001Z[GMT]"),
        ("2021-06-25 16:16:01.123999", "2021-06-25T16:16:01.123Z[GMT]"),
        ("1969-12-31 23:59:59.9995", "1969-12-31T23:59:59.999Z[GMT]"),
        (None, None),
    ],
)
def test_iso_gmt_text_ignores_session_zone(spark, value, expected):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = one_col(spark, [value]).select(F.col("v").cast("timestamp_ntz").alias("t"))
        got = df.select(iso_gmt_text(F.col("t"), TimestampNTZType())).collect()[0][0]
        ltz = one_col(spark, [value]).select(F.concat(F.col("v"), F.lit("Z")).cast("timestamp").alias("t"))
        got_ltz = ltz.select(iso_gmt_text(F.col("t"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected
    assert got_ltz == expected


def test_processing_time_fixed_clock(spark):
    assert spark.range(2).select(processing_time("2024-01-01T00:00:00Z")).distinct().collect()[0][0] == (
        "2024-01-01T00:00:00Z[GMT]"
    )
    assert format_gmt(dt.datetime(2021, 6, 25, 16, 16, 1, 120000)) == "2021-06-25T16:16:01.12Z[GMT]"


def test_processing_time_without_clock_is_one_value_per_batch(spark):
    start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    vals = spark.range(1000).repartition(8).select(processing_time(None).alias("p")).distinct().collect()
    assert len(vals) == 1
    assert dt.datetime.strptime(vals[0].p[:19], "%Y-%m-%dT%H:%M:%S") >= start


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Fri Jun 25 21:46:01 IST 2021", dt.datetime(2021, 6, 25, 16, 16, 1)),
        ("Sun Mar 01 00:00:13 PST 2026", dt.datetime(2026, 3, 1, 8, 0, 13)),
        ("Sun Mar 01 00:00:13 CET 2026", dt.datetime(2026, 2, 28, 23, 0, 13)),
        ("2026-03-01T05:30:13Z", dt.datetime(2026, 3, 1, 5, 30, 13)),
        ("Sat Jun 25 21:46:01 IST 2021", None),
        ("Fri Jun 25 21:46:01 XYZ 2021", None),
        ("fri Jun 25 21:46:01 IST 2021", None),
        (" Fri Jun 25 21:46:01 IST 2021", None),
        ("Mon Feb 30 00:00:00 UTC 2026", None),
        ("Fri Jun 25 24:46:01 IST 2021", None),
        (None, None),
    ],
)
def test_created_at_instant(spark, text, expected):
    assert one_col(spark, [text]).select(created_at_instant(F.col("v"))).collect()[0][0] == expected


def test_utf8_decoding_replaces_invalid_bytes(spark):
    raw = [b'{"a":"\xff\xfe12"}', b"ab\xe2\x82", b"\xed\xa0\x80z", None, b"\xe2\x82\xac ok"]
    got = [r[0] for r in one_col(spark, raw, "v binary").select(utf8_text(F.col("v"))).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in raw]


def test_topic_pattern_is_whole_name_and_case_sensitive(spark):
    df = one_col(spark, ["shop.orders", "shop.orders.retry", "shop.payments", "SHOP.orders", "shopXorders", "x.shop.orders"])
    exact = [r.v for r in df.where(topic_matches(r"shop\.orders", F.col("v"))).collect()]
    wide = [r.v for r in df.where(topic_matches(r"shop\.orders.*", F.col("v"))).collect()]
    assert exact == ["shop.orders"]
    assert wide == ["shop.orders", "shop.orders.retry"]


def test_type_rules_by_schema(spark):
    ddl = (
        "i int, l bigint, f float, d double, s string, t timestamp, n timestamp_ntz, dt date, "
        "b boolean, dec decimal(12,2), arr array<string>, st struct<a:string,b:int>, z int"
    )
    import decimal

    row = (
        7, 8, 0.1, 0.5, "x", dt.datetime(2026, 3, 16, 1, 2, 3, 450000), dt.datetime(2026, 3, 16),
        dt.date(2026, 3, 16), True, decimal.Decimal("12.50"), ["a", None], ("p", None), None,
    )
    norm = normalize_types(spark.createDataFrame([row], ddl))
    types = {f.name: f.dataType.simpleString() for f in norm.schema.fields}
    assert types["i"] == "bigint" and types["f"] == "double" and types["t"] == "string"
    assert types["dec"] == "decimal(12,2)" and types["st"] == "struct<a:string,b:int>"
    r = norm.collect()[0]
    assert r.f == 0.10000000149011612
    assert r.t == "2026-03-16T01:02:03.45Z[GMT]"
    assert r.n == "2026-03-16T00:00:00Z[GMT]" and r.dt == "2026-03-16T00:00:00Z[GMT]"
    body = norm.select(document_body(norm)).collect()[0][0]
    assert body.endswith('"st":{"a":"p","b":null},"z":null}')
    assert '"dec":12.50' in body


def test_order_fields_are_all_null_for_non_objects(spark):
    df = with_json_fields(one_col(spark, ["[1]", "7", '"s"', "{'customer_id':1,'order_id':'x'}"]), "v", ORDER_FIELDS)
    got = [tuple(r[f] for f in ORDER_FIELDS) for r in df.collect()]
    assert got[:3] == [(None,) * 4] * 3
    assert got[3][:2] == ("1", "x")
