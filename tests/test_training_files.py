"""Reading run-to-failure text files from a folder and parsing their lines."""

import os

import pytest

from wearwatch.sources import training_files as TF

VALUES = ["1", "1", "0.0004", "-0.0001", "100.0"] + [f"{500 + i}.25" for i in range(21)]


def _write(path, text, bom=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(("﻿" if bom else "") + text)


def test_separators_never_change_values(spark, tmp_path):
    root = str(tmp_path / "files")
    lines = [" ".join(VALUES), "  ".join(VALUES), "\t".join(VALUES), " ".join(VALUES) + "  ",
             " \t " + " ".join(VALUES)]
    _write(os.path.join(root, "train_a.txt"), "\n".join(lines) + "\n", bom=True)
    parsed = TF.parse_training_lines(TF.read_text_lines(spark, root)).collect()
    assert len(parsed) == 5
    first = parsed[0].asDict()
    for row in parsed:
        got = row.asDict()
        for k in first:
            if k != "line_id":
                assert got[k] == first[k]
    assert first["sensor_21"] == 520.25 and first["unit_id"] == 1


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    root = str(tmp_path / "files")
    texts = [f"{i} " + "x" * (i % 37) for i in range(3000)]
    _write(os.path.join(root, "sub", "train_a.txt"), "\n".join(texts) + "\n\n")
    _write(os.path.join(root, "b.txt"), "one\r\n\r\ntw\ro")
    _write(os.path.join(root, "empty.txt"), "")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        lines = TF.read_text_lines(spark, root)
        blocks = spark.read.option("recursiveFileLookup", "true").text(root).rdd.getNumPartitions()
        found = {(r.source_file, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert blocks > 5
    expected = {("sub/train_a.txt", i): text for i, text in enumerate([*texts, ""], 1)}
    assert found == expected | {("b.txt", 1): "one", ("b.txt", 2): "", ("b.txt", 3): "tw\ro"}


def test_only_training_files_are_read(spark, tmp_path):
    root = str(tmp_path / "files")
    _write(os.path.join(root, "train_a.txt"), " ".join(VALUES) + "\n")
    _write(os.path.join(root, "sub", "Train_b.txt"), " ".join(VALUES) + "\n")
    _write(os.path.join(root, "test_a.txt"), " ".join(VALUES) + "\n")
    _write(os.path.join(root, "RUL_a.txt"), "112\n")
    rows = TF.parse_training_lines(TF.read_text_lines(spark, root)).collect()
    assert sorted(r.source_file for r in rows) == ["sub/Train_b.txt", "train_a.txt"]


def test_no_training_file_fails(spark, tmp_path):
    root = str(tmp_path / "files")
    _write(os.path.join(root, "test_a.txt"), " ".join(VALUES) + "\n")
    with pytest.raises(TF.NoTrainingFilesError):
        TF.require_training_files(TF.read_text_lines(spark, root))


def test_rejects_with_reasons(spark):
    # Made-up damaged lines: a junk line, two records run together, a decimal comma,
    # a truncated record and an exponent with NaN that both parse.
    good = " ".join(VALUES)
    lines = [(1, "junk #x;;", "BAD_KEY"), (2, good + " " + good, "TOO_MANY_FIELDS"),
             (3, good.replace("0.0004", "0,0004"), "BAD_NUMBER"), (4, "1 7 0.1", None),
             (5, good.replace("100.0", "1e2").replace("500.25", "NaN"), None), (6, "   ", None),
             (7, "1.5 2 3", "BAD_KEY"), (8, "1 5\r", "BAD_KEY"), (9, "1 5 1.5\r", "BAD_NUMBER")]
    df = spark.createDataFrame([(i, "train_x.txt", i, text) for i, text, _ in lines],
                               "line_id BIGINT, source_file STRING, line_no BIGINT, line STRING")
    rej = {r.line_id: r.reason for r in TF.training_line_rejects(df).collect()}
    assert rej == {i: reason for i, _, reason in lines if reason}
    ok = {r.line_id: r for r in TF.parse_training_lines(df).collect()}
    assert set(ok) == {4, 5}
    assert ok[4].cycle == 7 and ok[4].op_setting_1 == 0.1 and ok[4].sensor_21 is None
    assert ok[5].op_setting_3 == 100.0 and ok[5].sensor_1 is None


def test_whole_lines_and_single_tokens_are_checked_alike(spark):
    # Made-up lines at the edges of what parses.
    texts = ["1 2 nan NaN +5 .5 5. 1e5", "1 2 \t 3 ", "﻿ 1\t2 NAN", "1 2 1d", "1 2 Infinity", "1 2 -nan", "1 2 3\n",
             "99999999999999999999 1", "0000000000000000000001 5 1.5", "1 2 " + "3 " * 24, "1 2 " + "3 " * 25, "+1 -2 -0"]
    df = spark.createDataFrame([(i, "a/train_x.txt", i, text) for i, text in enumerate(texts)],
                               "line_id BIGINT, source_file STRING, line_no BIGINT, line STRING")
    ok = {r.line_id: r for r in TF.parse_training_lines(df).collect()}
    rejected = {r.line_id for r in TF.training_line_rejects(df).collect()}
    tokens = TF.tokenized_training_lines(df).collect()
    assert set(ok) == {r.line_id for r in tokens if r.reason is None} == {0, 1, 2, 8, 9, 11}
    assert rejected == {r.line_id for r in tokens if r.reason}
    assert ok[0][4:11] == (None, None, 5.0, 0.5, 5.0, 100000.0, None)
    assert (ok[2].unit_id, ok[2].cycle, ok[2].op_setting_1) == (1, 2, None)
    assert (ok[8].unit_id, ok[11].unit_id, ok[11].cycle, ok[9].sensor_21) == (1, 1, -2, 3.0)


def test_lines_are_split_once_per_row(spark):
    df = spark.createDataFrame([(1, "train_x.txt", 1, "1 2 3")],
                               "line_id BIGINT, source_file STRING, line_no BIGINT, line STRING")
    plan = TF.parse_training_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") <= 1
