import csv
import os
import tempfile

import pytest

from shopscope.operators import cleaning as C
from shopscope.schema import REQUIRED_COLUMNS
from shopscope.sources import orders as S
from tests.fixtures import BASE


def test_csv_export_keeps_file_order_and_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", newline="", encoding="utf-8") as fh:
        writer = csv.writer(fh)
        writer.writerow(REQUIRED_COLUMNS)
        for i in range(30):
            row = dict(BASE, order_id=f"ORD{29 - i:03d}", review_text=f"line {i}, with a comma")
            writer.writerow([row[c] for c in REQUIRED_COLUMNS])
    df = S.read_export_csv(spark, path)
    rows = df.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 31))
    assert [r.review_text for r in rows] == [f"line {i}, with a comma" for i in range(30)]
    assert all(t == "string" for c, t in df.dtypes if c != "line_no")
    assert C.clean_orders(df).count() == 30


def test_csv_export_of_several_files_with_quoted_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    for name, rows in (("b", 400), ("a", 3)):
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh)
            writer.writerow(REQUIRED_COLUMNS)
            for i in range(rows):
                row = dict(BASE, order_id=f"{name}{i:03d}", review_text='two\nlines, "quoted"')
                writer.writerow([row[c] for c in REQUIRED_COLUMNS])
    found = S.read_export_csv(spark, folder).orderBy("line_no").collect()
    assert [r.order_id for r in found] == [f"a{i:03d}" for i in range(3)] + [f"b{i:03d}" for i in range(400)]
    assert [r.line_no for r in found] == list(range(1, 404)) and {r.review_text for r in found} == {'two\nlines, "quoted"'}


def test_csv_text_stays_as_written_and_columns_are_checked(spark, tmp_path):
    """Made-up awkward fields: outer spaces, backslashes, quotes, emptiness, and records over several lines."""
    odd = ["  padded ", "back\\slash\\", 'say ""hi""', "", '""', "ünï 🎉", "one\n\ntwo", "N/A"]
    with open(tmp_path / "x.csv", "w", newline="", encoding="utf-8") as fh:
        fh.write(",".join(REQUIRED_COLUMNS) + "\n")
        for text in odd:
            fh.write(",".join(f'"{text}"' if c == "review_text" and text != '""' else (text if c == "review_text" else "") for c in REQUIRED_COLUMNS) + "\n")
    found = S.read_export_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [r.review_text for r in found] == ["  padded ", "back\\slash\\", 'say "hi"', None, None, "ünï 🎉", "one\n\ntwo", "N/A"]
    assert {r.order_id for r in found} == {None} and [r.line_no for r in found] == list(range(1, 9))
    (tmp_path / "short.csv").write_text("order_id,customer_id\n1,2\n")
    with pytest.raises(ValueError, match="rating"):
        S.read_export_csv(spark, str(tmp_path / "short.csv"))
