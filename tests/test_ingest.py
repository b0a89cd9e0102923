"""Ingestion jobs against DuckDB, Python's csv module and round trips."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from clickguard.plans import ingest as ing
from clickguard.sources.csv_records import decode_messages
from tests.conftest import duck_for, odd_dir, sf_dir
from tests.frames import assert_same_rows, duck_rows, spark_rows

CASES = [
    (ing.read_labelled_csv, ing.READ_LABELLED_CSV_SQL,
     ["line_id", "uuid", "visit_time", "user_id", "item_id", "features", "label"]),
    (ing.read_labelled_csv_with_defaults, ing.READ_LABELLED_CSV_WITH_DEFAULTS_SQL,
     ["line_id", "uuid", "visit_time", "user_id", "item_id", "features", "label"]),
    (ing.validate_labelled_lines, ing.VALIDATE_LABELLED_LINES_SQL, ["reason", "lines"]),
    (ing.decode_visit_messages, ing.DECODE_VISIT_MESSAGES_SQL,
     ["msg_offset", "uuid", "visit_time", "user_id", "item_id", "features"]),
    (ing.quarantine_bad_messages, ing.QUARANTINE_BAD_MESSAGES_SQL, ["msg_offset", "value", "reason"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, columns):
    data = odd_dir() if folder == "odd" else sf_dir(folder)
    got = spark_rows(job(spark, data), columns)
    want = duck_rows(duck_for(data), sql, columns)
    assert_same_rows(got, want)


def _python_fields(value: str):
    if value == "":
        return [None]
    return [f if f != "" else None for f in next(csv.reader([value]))]


def test_message_decoding_matches_python_csv(spark):
    data = sf_dir("sf0.01")
    raw = spark.read.parquet(f"{data}/visit_messages.parquet").select("msg_offset", "value")
    dec = {r.msg_offset: r for r in decode_messages(raw).collect()}
    for r in raw.collect():
        fields = _python_fields(r.value)
        got = dec[r.msg_offset]
        if len(fields) == 5 and r.value != "":
            assert got.problem is None
            assert [got.uuid, got.visit_time, got.user_id, got.item_id, got.features] == fields
        else:
            assert got.problem is not None


def test_edge_messages(spark):
    # Made-up messages covering quoting and field-count cases.
    rows = [(1, 'a,b,c,d,e'), (2, 'a,b,c,d'), (3, 'a,b,c,d,e,f'), (4, ''),
            (5, '"""41""",t,u,i,f f'), (6, '"4,1",t,,i,"1 2"'), (7, ' a ,b,c,d, e ')]
    df = spark.createDataFrame(rows, "msg_offset long, value string")
    got = {r.msg_offset: r for r in decode_messages(df).collect()}
    assert got[1].problem is None and got[1].features == "e"
    assert got[2].problem == "too_few_fields"
    assert got[3].problem == "too_many_fields"
    assert got[4].problem == "empty"
    assert got[5].uuid == '"41"'
    assert got[6].uuid == "4,1" and got[6].user_id is None and got[6].features == "1 2"
    assert got[7].uuid == " a " and got[7].features == " e "


def test_published_visits_decode_back(spark):
    data = odd_dir()
    visits = spark.read.parquet(f"{data}/labelled_visits.parquet")
    values = ing.visit_values(visits).withColumn("msg_offset", F.monotonically_increasing_id())
    dec = decode_messages(values)
    assert dec.where(F.col("problem").isNotNull()).count() == 0
    fields = ["uuid", "visit_time", "user_id", "item_id", "features"]
    assert_same_rows(spark_rows(dec, fields), spark_rows(visits, fields))


def test_fail_mode_raises_on_bad_message(spark):
    with pytest.raises(Exception):
        ing.decode_visit_messages(spark, sf_dir("sf0.01"), on_bad="fail").collect()


@pytest.mark.parametrize("defaults", [False, True])
def test_csv_files_read_like_the_line_table(spark, scratch_dir, defaults):
    from clickguard.sources.csv_files import read_labelled_files
    data = sf_dir("sf0.01")
    folder = os.path.join(scratch_dir, "labelled_csv")
    spark.read.parquet(f"{data}/labelled_lines.parquet").select(F.col("line").alias("value")) \
        .write.text(folder)
    got, rejected = read_labelled_files(spark, folder, defaults=defaults)
    job = ing.read_labelled_csv_with_defaults if defaults else ing.read_labelled_csv
    cols = ["uuid", "visit_time", "user_id", "item_id", "features", "label"]
    assert_same_rows(spark_rows(got, cols), spark_rows(job(spark, data), cols))
    assert rejected.count() > 0
