"""Reading headerless labelled CSV files from storage.

Files are scanned as text and each line is decoded with the same rules as
the line table: Spark's CSV reader inside a projection plus a field count,
so malformed lines are classified instead of silently padded or cut (a
plain CSV scan in a dropping mode returns different row counts depending on
the columns selected).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.config import LABELLED_FIELDS
from clickguard.session import reusable, ship_package
from clickguard.sources.csv_records import decode_labelled_lines


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` with the file each came from."""
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def read_labelled_files(spark: SparkSession, path: str, defaults: bool = False) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (the six typed columns) and rejected lines with their reason.

    Empty lines are skipped; lines without six fields or with a label that
    is not an integer are rejected.  With ``defaults`` empty fields take
    '-1', 75 zeros or label 0.  Text files carry no line numbers, so rows
    have no line id.
    """
    from clickguard.plans.ingest import with_defaults
    lines = scan_lines(spark, path).withColumn("line_id", F.lit(None).cast("bigint"))
    dec = decode_labelled_lines(lines)
    rejected = dec.where(F.col("reject").isNotNull() & (F.col("reject") != "empty_line")) \
                  .select("line", F.col("reject").alias("reason"))
    accepted = dec.where(F.col("reject").isNull()).select("line_id", *LABELLED_FIELDS)
    if defaults:
        accepted = with_defaults(accepted)
    return accepted.drop("line_id"), rejected


# --------------------------------------------------------------------------
# Records that hold line breaks
# --------------------------------------------------------------------------

# A whole quoted field, and the rest of one that an earlier line began.
_QUOTED = re.compile(r'(^|,)"[^"]*+(?:""[^"]*+)*+"')
_REST_OF_FIELD = re.compile(r'[^"]*+(?:""[^"]*+)*+"')
_OPENING = re.compile(r'(?:^|,)"')

_PIECE_SCHEMA = "file string, start bigint, number bigint, opens boolean, closes boolean, value string"


def ends_in_quotes(line: str, in_quotes: bool) -> bool:
    """Whether a quoted field is open after a line, given whether one was open before it."""
    if in_quotes:
        rest = _REST_OF_FIELD.match(line)
        if not rest:
            return True
        # What follows the closing quote belongs to the same field.
        line = " " + line[rest.end():]
    return bool(_OPENING.search(_QUOTED.sub(r"\1", line)))


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool, np.ndarray]]:
    """Runs of lines of one block: the lines, whether the block begins, and which lines have a quote."""
    last = None
    for batch in batches:
        blocks = list(zip(batch["file"].to_pylist(), batch["start"].to_pylist())) if batch.num_rows else []
        at = 0
        for block, run in groupby(blocks):
            n = len(list(run))
            lines = batch.slice(at, n)
            yield lines, block != last, np.flatnonzero(pc.match_substring(lines["value"], '"'))
            last, at = block, at + n


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block: is a quoted field open at its end if none is open at its begin, and if one is?"""
    out = []
    for lines, begins, quoted in _by_block(batches):
        if begins:
            out.append({"file": lines["file"][0].as_py(), "start": lines["start"][0].as_py(), "after": [False, True]})
        for k in quoted:
            line = lines["value"][int(k)].as_py()
            out[-1]["after"] = [ends_in_quotes(line, state) for state in out[-1]["after"]]
    if out:
        yield pa.RecordBatch.from_pylist(out)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of every record within a block; a record that crosses blocks leaves a piece in each."""
    waiting: list | None = None      # lines of an unfinished record
    opens, number, file, start = True, 0, None, None

    def batch(values: pa.Array | list, is_open: bool, is_closed: bool) -> pa.RecordBatch:
        nonlocal number
        n = len(values)
        number += n
        return pa.RecordBatch.from_arrays(
            [pa.array([file] * n, pa.string()), pa.array([start] * n, pa.int64()),
             pa.array(range(number - n, number), pa.int64()), pa.array([is_open] * n, pa.bool_()),
             pa.array([is_closed] * n, pa.bool_()), pa.array(values, pa.string())], names=["file", "start", "number", "opens", "closes", "value"])

    for lines, begins, quoted in _by_block(batches):
        if begins:
            if waiting:
                yield batch(["\n".join(waiting)], opens, False)
            file, start, number = lines["file"][0].as_py(), lines["start"][0].as_py(), 0
            waiting, opens = ([], False) if lines["in_quotes"][0].as_py() else (None, True)
        values, at = lines["value"], 0
        for k in map(int, quoted):
            line = values[k].as_py()
            was_open, is_open = waiting is not None, ends_in_quotes(line, waiting is not None)
            if not was_open and not is_open:
                continue
            if was_open:
                waiting += values.slice(at, k - at).to_pylist() + [line]
            else:
                yield batch(values.slice(at, k - at).to_pylist(), True, True)
                waiting, opens = [line], True
            at = k + 1
            if not is_open:
                yield batch(["\n".join(waiting)], opens, True)
                waiting = None
        if waiting is None:
            yield batch(values.slice(at).to_pylist(), True, True)
        else:
            waiting += values.slice(at).to_pylist()
    if waiting:
        yield batch(["\n".join(waiting)], opens, False)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """CSV records of the files under ``path`` as text: (file, value); a line break in quotes doesn't end a record.

    Files stay splittable.  A first pass notes for every block whether it
    ends within quotes, which tells how the next one begins; then every task
    joins the lines of its own records, and only records that cross blocks
    are put together by a shuffle.  A quote that is never closed runs to the
    end of its file.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    ends = reusable(lines.mapInArrow(_block_ends, "file string, start bigint, after array<boolean>"))
    before = F.aggregate(
        F.slice("blocks", 1, F.col("k")), F.lit(False), lambda state, b: F.get(b["after"], state.cast("int")))
    # One row per block, and only those that begin within quotes travel to the tasks.
    inside = (ends.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("start", "after"))).alias("blocks"))
              .select("file", "blocks", F.posexplode("blocks").alias("k", "block"))
              .select("file", "block.start", before.alias("in_quotes"),
                      F.get("block.after", before.cast("int")).alias("open_after")))
    inside = reusable(inside.where("in_quotes or open_after"))
    pieces = lines.join(F.broadcast(inside.where("in_quotes").drop("open_after")), ["file", "start"], "left").select(
        "value", "file", "start", F.coalesce("in_quotes", F.lit(False)).alias("in_quotes")).mapInArrow(_pieces, _PIECE_SCHEMA)
    whole = pieces.where("opens and closes").select("file", "value")
    if inside.isEmpty():
        return whole
    order = Window.partitionBy("file").orderBy("start", "number")
    torn = pieces.where("not (opens and closes)").withColumn("record", F.sum(F.col("opens").cast("int")).over(order))
    parts = F.array_sort(F.collect_list(F.struct("start", "number", "value")))
    return whole.union(torn.groupBy("file", "record").agg(F.array_join(
        F.transform(parts, lambda p: p["value"]), "\n").alias("value")).select("file", "value"))
