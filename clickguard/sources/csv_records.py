"""Decoding CSV records held in a string column (file lines or messages).

A record is decoded with Spark's CSV reader (``from_csv``) and its field
count is measured separately, so that a record with too few fields can be
told from one with too many.  Everything is a built-in expression and runs
row-parallel without shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.config import LABELLED_FIELDS, VISIT_FIELDS
from clickguard.functions.csv_fields import decode_record, field_count

INTEGER_PATTERN = r"^-?[0-9]+\z"


def message_problem(value: Column, expected_fields: int) -> Column:
    """Reason a message cannot be decoded, or null when it has the right shape."""
    n = field_count(value)
    return (F.when(value == "", F.lit("empty"))
            .when(n < expected_fields, F.lit("too_few_fields"))
            .when(n > expected_fields, F.lit("too_many_fields")))


def decode_messages(df: DataFrame, value_col: str = "value",
                    fields: tuple[str, ...] = VISIT_FIELDS,
                    keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Add decoded string fields and a ``problem`` column to raw records."""
    value = F.col(value_col)
    # Only records of the right shape reach the CSV parser, which gives up on very many columns.
    return (df.select(*keep, value.alias("_value"))
              .select(*keep, F.col("_value"), message_problem(F.col("_value"), len(fields)).alias("problem"))
              .select(*keep, F.col("_value"), "problem",
                      decode_record(F.when(F.col("problem").isNull(), F.col("_value")), fields).alias("_rec"))
              .select(*keep, "_value", "problem",
                      *[F.col("_rec")[f].alias(f) for f in fields]))


def decode_labelled_lines(lines: DataFrame) -> DataFrame:
    """Decode labelled CSV lines into six fields plus a rejection reason.

    ``reject`` is null for accepted lines, 'empty_line' for empty lines
    (skipped silently), 'wrong_field_count' and 'bad_label' otherwise.
    ``label`` is the integer label, null when its field is empty.
    """
    line = F.col("line")
    n = field_count(line)
    rec = decode_record(F.when(n == len(LABELLED_FIELDS), line), LABELLED_FIELDS)
    decoded = lines.select("line_id", line.alias("line"), n.alias("_n"), rec.alias("_rec"))
    label_text = F.col("_rec")["label"]
    label_ok = label_text.isNull() | (label_text.rlike(INTEGER_PATTERN) & label_text.try_cast("int").isNotNull())
    reject = (F.when(F.col("line") == "", F.lit("empty_line"))
              .when(F.col("_n") != len(LABELLED_FIELDS), F.lit("wrong_field_count"))
              .when(~label_ok, F.lit("bad_label")))
    return decoded.select(
        "line_id", "line", reject.alias("reject"),
        *[F.col("_rec")[f].alias(f) for f in LABELLED_FIELDS[:-1]],
        label_text.alias("label_text"),
        F.when(label_ok, label_text.try_cast("int")).alias("label"),
    )

