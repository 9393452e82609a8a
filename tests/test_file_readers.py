"""The exported-format readers on small files written by the tests.

The file contents are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from starforge.sources.files import CORRUPT_RECORD, read_json_lines, read_tip_csv

TIP_CSV = (
    "business_id,compliment_count,date,text,user_id\n"
    'b1,2,2020-01-02,"line one\nline two",u1\n'
    'b2,x,2019-02-30,"she said ""hi"", then left",NULL\n'
    'b3, 2,2019-03-04 10:11:12,plain,\n'
    "b4,NULL,NULL,NULL,u4\n"
    'b5,-7,2021-12-31,"",u5\n'
)


def test_tip_csv_types_strictly_and_keeps_rows(spark):
    folder = tempfile.mkdtemp(prefix="starforge-csv-")
    with open(os.path.join(folder, "tip.csv"), "w", encoding="utf-8") as f:
        f.write(TIP_CSV)
    rows = {r.business_id: r for r in read_tip_csv(spark, folder).collect()}
    assert set(rows) == {"b1", "b2", "b3", "b4", "b5"}
    assert rows["b1"].compliment_count == 2 and rows["b1"].date.isoformat() == "2020-01-02"
    assert rows["b1"].text == "line one\nline two"
    assert rows["b2"].compliment_count is None and rows["b2"].date is None
    assert rows["b2"].text == 'she said "hi", then left' and rows["b2"].user_id is None
    assert rows["b3"].compliment_count is None and rows["b3"].date is None and rows["b3"].user_id is None
    assert (rows["b4"].compliment_count, rows["b4"].date, rows["b4"].text) == (None, None, None)
    assert rows["b5"].compliment_count == -7 and rows["b5"].text is None


def test_json_lines_keep_malformed_lines(spark):
    folder = tempfile.mkdtemp(prefix="starforge-json-")
    with open(os.path.join(folder, "checkin.json"), "w", encoding="utf-8") as f:
        f.write('{"business_id": "b1", "date": "2020-01-02 03:04:05, bad, "}\n')
        f.write('{"business_id": "b2"}\n')
        f.write("not json\n")
    rows = read_json_lines(spark, folder).select("business_id", "date", CORRUPT_RECORD).collect()
    got = sorted((tuple(r) for r in rows), key=repr)
    assert got == sorted([
        ("b1", "2020-01-02 03:04:05, bad, ", None),
        ("b2", None, None),
        (None, None, "not json"),
    ], key=repr)


def test_json_lines_without_malformed_lines_still_have_the_column(spark):
    folder = tempfile.mkdtemp(prefix="starforge-json-")
    with open(os.path.join(folder, "checkin.json"), "w", encoding="utf-8") as f:
        f.write('{"business_id": "b1", "date": "2020-01-02 03:04:05"}\n')
    df = read_json_lines(spark, folder)
    assert CORRUPT_RECORD in df.columns
    assert df.where(df[CORRUPT_RECORD].isNotNull()).count() == 0
