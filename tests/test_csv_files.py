"""Records with line breaks, however the files are cut; all records are made up for the tests."""

from __future__ import annotations

import csv
import io
import random

import pytest

from clickguard.session import new_work_path
from clickguard.sources.csv_files import ends_in_quotes, read_records


@pytest.mark.parametrize(("line", "before", "after"), [
    ("a,b", False, False), ("a,b", True, True), ('a,"b', False, True), ('a,"b"', False, False), ('a,"b""', False, True),
    ('a,"b"",c', False, True), ('b",c', True, False), ('b"",c', True, True), ('b"",c",d', True, False),
    ('b","c', True, True), ('a"b,c', False, False), ('"', False, True), ('"', True, False), ('""', False, False),
    ('""', True, True), ("", True, True), ('"a"b,"c', False, True)])
def test_quotes_open_and_close(line, before, after):
    assert ends_in_quotes(line, before) is after


@pytest.mark.parametrize("block", [64, 500, 1 << 20])
def test_records_end_only_outside_quotes(spark, block):
    pick = random.Random(5)
    words = ["a", "bb", 'say "x"', "one,two", "line\nbreak", "\n", '"\n"', "", "é" * 9, "long\n" * 40]
    texts = []
    for k in range(300):
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow([str(k), pick.choice(words), pick.choice(words)])
        texts.append(out.getvalue())
    folder = new_work_path(spark, "records")
    spark.createDataFrame([(t,) for t in texts[:200]], "value string").coalesce(1).write.text(folder)
    spark.createDataFrame([(t,) for t in texts[200:]], "value string").coalesce(1).write.mode("append").text(folder)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        assert sorted(r.value for r in read_records(spark, folder).collect()) == sorted(texts)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
