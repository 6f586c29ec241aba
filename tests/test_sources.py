"""File readers and writers: malformed lines, round trips and line numbers."""

from __future__ import annotations

import gzip
import os

import pytest

from tidewater.sources import centroids, feature_matrix, key_counts, lines, pagecounts


def _lines(spark, values, file_name="f"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], "file_name string, line_no bigint, line string")


def test_key_counts_split_at_last_comma(spark):
    # Made-up lines, most of them malformed on purpose.
    df = _lines(spark, ["x,,7", "x,seven", "x, 7", "x,7.0", "x,", "x", "", ",5", "k,-3", "big,99999999999999999999", "t,7\r"])
    got = [(r.key, r.value) for r in key_counts.load_key_counts(df).orderBy("line_no").collect()]
    assert got == [("x,", 7), ("", 5), ("k", -3)]
    assert key_counts.key_count_rejects(df).count() == 8


def test_key_counts_strict_mode_fails(spark):
    df = _lines(spark, ["a,1", "bad"])
    with pytest.raises(Exception, match="invalid key,count line"):
        key_counts.load_key_counts(df, strict=True).collect()


def test_key_counts_round_trip(spark, tmp_dir):
    df = key_counts.load_key_counts(_lines(spark, ["a,1", "b,c,,-2", ",0", "é,9223372036854775807"]))
    key_counts.write_key_counts(df, f"{tmp_dir}/plain", single_file=True)
    assert len([f for f in os.listdir(f"{tmp_dir}/plain") if f.startswith("part-")]) == 1
    back = key_counts.load_key_counts(spark.read.text(f"{tmp_dir}/plain").withColumnRenamed("value", "line"))
    assert sorted((r.key, r.value) for r in back.collect()) == sorted((r.key, r.value) for r in df.collect())
    key_counts.write_key_counts(df, f"{tmp_dir}/tuple", style="tuple")
    assert sorted(r.value for r in spark.read.text(f"{tmp_dir}/tuple").collect())[0].startswith("(")


def test_pagecount_lines(spark):
    # Made-up dump lines, several malformed on purpose.
    name = "dumps/pagecounts-20200102-130000.gz"
    df = spark.createDataFrame(
        [(name, "xx A 1 2"), (name, "  en  B  3 4 "), (name, "en\tC 1 2"), (name, "en D - 2"), (name, ""), (name, "en E 1"), (name, "en F 99999999999999999999 1")],
        "file_name string, line string",
    )
    valid = pagecounts.load_pagecounts(df).orderBy("title").collect()
    assert [(r.project, r.title, r.views, r.bytes, r.hour) for r in valid] == [("xx", "A", 1, 2, 13), ("en", "B", 3, 4, 13)]
    assert str(valid[0].ts) == "2020-01-02 13:00:00"
    assert pagecounts.pagecount_rejects(df).count() == 5


def test_feature_matrix_headers_and_rejects(spark):
    # Made-up matrix lines with header copies and malformed rows.
    df = spark.createDataFrame(
        [
            ("a.csv", 1, "id,g1,g2"),
            ("a.csv", 2, "s1,1.5, 2e-3"),
            ("a.csv", 3, "ID,G1,G2"),
            ("a.csv", 4, "s2,NaN,1"),
            ("a.csv", 5, "s3,1,2,3"),
            ("b.csv", 1, "id,g1,g2"),
            ("b.csv", 2, "s4,,1"),
            ("b.csv", 3, "s5,-.5,+1."),
        ],
        "file_name string, line_no bigint, line string",
    )
    assert feature_matrix.matrix_header(df) == "id,g1,g2"
    got = [(r.id, r.features) for r in feature_matrix.load_feature_matrix(df).orderBy("file_name", "line_no").collect()]
    assert got == [("s1", [1.5, 0.002]), ("s5", [-0.5, 1.0])]
    assert sorted(r.line_no for r in feature_matrix.feature_matrix_rejects(df).collect()) == [2, 4, 5]


def test_read_lines_numbers_lines_per_file(spark, tmp_dir):
    with open(f"{tmp_dir}/one.txt", "w") as f:
        f.write("\n".join(f"a{i}" for i in range(2500)) + "\n")
    with gzip.open(f"{tmp_dir}/two.txt.gz", "wt") as f:
        f.write("x\r\ny\n\nz")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = lines.read_lines(spark, tmp_dir, line_numbers=True)
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    one = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("one.txt"))
    assert one == [(i + 1, f"a{i}") for i in range(2500)]
    two = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("two.txt.gz"))
    assert two == [(1, "x"), (2, "y"), (3, ""), (4, "z")]


def test_centroid_report_round_trip(spark, tmp_dir):
    centers = [[0.0, 0.25, 0.75], [1 / 3, 2 / 3, 0.0]]
    centroids.write_centroids(spark, centers, f"{tmp_dir}/report", heading="test report")
    text = spark.read.text(f"{tmp_dir}/report").collect()
    assert text[0].value == "test report" and len(text) == 3
    back = centroids.read_centroid_report(spark, f"{tmp_dir}/report").orderBy("cluster").collect()
    assert [r.center for r in back] == centers


def test_writers_refuse_an_existing_folder_unless_replacing(spark, tmp_dir):
    df = key_counts.load_key_counts(_lines(spark, ["a,1"]))
    key_counts.write_key_counts(df, f"{tmp_dir}/out")
    with pytest.raises(Exception, match="already exists"):
        key_counts.write_key_counts(df, f"{tmp_dir}/out")
    key_counts.write_key_counts(key_counts.load_key_counts(_lines(spark, ["b,2"])), f"{tmp_dir}/out", replace=True)
    assert [r.value for r in spark.read.text(f"{tmp_dir}/out").collect()] == ["b,2"]
