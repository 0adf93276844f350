"""Headed CSV files with awkward names, headers and widths; the contents are made up for the test."""

from __future__ import annotations

import os

import pytest

from medallo.sources.csv_files import read_csv_files


def _read(spark, folder, contents, columns=("a", "b")):
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    files = spark.createDataFrame(list(enumerate(contents)), "file_id bigint, file_name string")
    rows, overlong = read_csv_files(spark, folder, files, columns)
    return sorted(map(tuple, rows.collect())), [r[0] for r in overlong.collect()]


def test_names_headers_and_widths(spark, scratch):
    wide = ",".join(f"c{i}" for i in range(38))
    rows, overlong = _read(
        spark,
        scratch,
        {
            "with space+plus.csv": "b,a\n1,2\n",
            "blank name.csv": ",a,b\n0,x,y\n",
            "wide.csv": f"a,{wide},b\n7,{wide},8\n",
            "long.csv": "a,b\n1,2,3\n",
        },
    )
    assert rows == [(0, 2, "2", "1"), (1, 2, "x", "y"), (2, 2, "7", "8")]
    assert overlong == [3]


def test_fields_and_lines_are_counted_exactly(spark, scratch):
    rows, overlong = _read(
        spark,
        scratch,
        {
            "empty field too many.csv": "a,b\nR2,2,\n",
            "short.csv": "a,b\n1\n,2\n",
            "blank lines.csv": "a,b\r\n\r\n1,2\r\n\n\n3,4",
            "breaks.csv": 'b,a\n"x\ny","1,""2""\r\n3"\n5,6\n"\n\n",7\n',
            "quotes.csv": 'a,b\n"",""""\n"N/A",\\"\n',
        },
    )
    assert overlong == [0]
    assert sorted(rows, key=str) == sorted([
        (1, 2, "1", None), (1, 3, None, "2"), (2, 3, "1", "2"), (2, 6, "3", "4"),
        (3, 2, '1,"2"\r\n3', "x\ny"), (3, 5, "6", "5"), (3, 6, "7", "\n\n"), (4, 2, None, '"'), (4, 3, None, '\\"'),
    ], key=str)


def test_lines_of_files_read_in_pieces(spark, scratch):
    text = "a,b\n" + "".join(f'{i},"{"x" * (i % 50)}\n""{i}"""\n' if i % 3 else f"{i},z\n" for i in range(2000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows, _ = _read(spark, scratch, {"long.csv": text})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    line, expected = 2, []
    for i in range(2000):
        expected.append((0, line, str(i), f'{"x" * (i % 50)}\n"{i}"' if i % 3 else "z"))
        line += 2 if i % 3 else 1
    assert rows == expected


def test_missing_file_is_an_error(spark, scratch):
    files = spark.createDataFrame([(1, "gone.csv")], "file_id bigint, file_name string")
    with open(os.path.join(scratch, "here.csv"), "w") as f:
        f.write("a,b\n1,2\n")
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        read_csv_files(spark, scratch, files, ("a", "b"))


def test_files_are_opened_once(spark, scratch):
    """What is read stays the same when the files are gone."""
    name = os.path.join(scratch, "once.csv")
    with open(name, "w") as f:
        f.write('a,b\n1,"x\ny"\n')
    rows, overlong = read_csv_files(spark, scratch, spark.createDataFrame([(1, "once.csv")], "file_id bigint, file_name string"), ("a", "b"))
    os.remove(name)
    assert [tuple(r) for r in rows.collect()] == [(1, 2, "1", "x\ny")] and overlong.count() == 0
