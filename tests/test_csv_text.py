"""The CSV tokenizer against Python's csv module as a brute-force reference."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.csv_text import csv_fields, csv_records
from tidewater.sources.landed_csv import with_header

ALPHABET = st.sampled_from(list('ab ,"\r\néł\t;x1+0'))
VALUE = st.text(ALPHABET, min_size=0, max_size=8)


def parse(spark, contents):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "i int, content string")
    recs = df.select("i", F.posexplode(csv_records(F.col("content"))).alias("n", "r"))
    out = recs.select("i", "n", csv_fields(F.col("r")).alias("f")).orderBy("i", "n").collect()
    return {i: [r["f"] for r in out if r["i"] == i] for i in range(len(contents))}


def expected(rows):
    # Empty fields read as null.  csv.writer writes a row of one empty field as "",
    # so it stays a record rather than a blank line.
    return [[v if v != "" else None for v in row] for row in rows]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(VALUE, min_size=1, max_size=5), min_size=1, max_size=6),
       st.sampled_from(["\r\n", "\n"]))
def test_round_trip_matches_python_csv(spark, rows, line_end):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator=line_end).writerows(rows)
    got = parse(spark, [buf.getvalue()])[0]
    # csv.writer quotes fields holding \r, \n, quotes or commas, so each row is one record.
    want = expected(rows)
    assert got == want


def test_odd_records(spark):
    content = 'a,"b,c","d ""q""",\r\n\r\n"multi\r\nline",  , x \n,\n'
    got = parse(spark, [content])[0]
    assert got == [["a", "b,c", 'd "q"', None], ["multi\r\nline", "  ", " x "], [None, None]]


def test_header_matched_by_name(spark):
    content = "age,customer_id,customer_name\r\n41,00000007,  Ann \r\n,,\r\n7,\"0001\"\r\n"
    files = spark.createDataFrame([(1, content), (2, "customer_id,customer_name")], "file_id long, content string")
    rows = with_header(files, ("customer_id", "customer_name", "age", "email")).orderBy("file_id", "line_no").collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, "00000007", "  Ann ", "41", None),
        (1, 2, None, None, None, None),
        (1, 3, "0001", None, "7", None),
    ]
