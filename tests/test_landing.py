"""Landed CSV records against a brute-force parse with Python's csv module."""

import csv
import io

import pytest
from sootline.schema import READING_COLUMNS
from sootline.sources.landing import landed_records
from sootline.sources.tables import read_table


def brute_records(rows):
    out = []
    for path, content in rows:
        if not path.endswith(".csv"):
            continue
        text = content[1:] if content.startswith("﻿") else content
        lines = text.split("\n")
        header = lines[0].split(",")
        for i, line in enumerate(lines[1:], start=1):
            if line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            rec = {}
            for name, value in zip(header, fields):
                rec.setdefault(name, value)
            out.append((path, i, *[rec.get(c) or None for c in READING_COLUMNS]))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_records_match_csv_module(spark, request, which):
    files = read_table(spark, request.getfixturevalue(which), "landing_files")
    expected = brute_records([(r.file_path, r.content) for r in files.select("file_path", "content").collect()])
    got = [tuple(r) for r in landed_records(files).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
