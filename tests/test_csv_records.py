"""Broken CSV records (made up here) are set apart with their text and reason."""

from __future__ import annotations
from candela.sources.csv_records import read_records, records

TYPES = {"id": "bigint", "share": "double", "n": "int", "note": "string"}
TEXT = ('id,share,n,note\r\n1,1.5e2,NA,"a, ""b""\nc"\r\n\r\n2,x,3,d\n3,.5,3000000000,e\n4,1,2\n5,1,2,"f" g\n'
        '6,1,2,h"i\n7,None,-3, \n8,1,2,"never closed\n9,1,2,j')


def test_records_with_reasons(spark):
    texts = spark.createDataFrame([("a", TEXT), ("b", None), ("c", "id,share,n,note"), ("d", "h\n1,2,3,")], "file_name string, content string")
    got = {(r.file_name, r.record_no): tuple(r)[2:] for r in read_records(texts, TYPES).collect()}
    bad = (None,) * 4
    assert got == {
        ("a", 1): (1, 150.0, None, 'a, "b"\nc', None, None), ("a", 2): (*bad, "number", "2,x,3,d"),
        ("a", 3): (*bad, "number", "3,.5,3000000000,e"), ("a", 4): (*bad, "fields", "4,1,2"),
        ("a", 5): (*bad, "quote", '5,1,2,"f" g'), ("a", 6): (6, 1.0, 2, 'h"i', None, None), ("a", 7): (7, None, -3, " ", None, None),
        ("a", 8): (*bad, "quote", '8,1,2,"never closed\n9,1,2,j'), ("d", 1): (1, 2.0, 3, None, None, None)}


def test_long_quoted_field():
    assert [fields for _, fields, _ in records('"' + 'ab""' * 500_000 + '",1')] == [['ab"' * 500_000, "1"]]
