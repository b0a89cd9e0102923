"""Column expressions over the space-separated feature string.

All of these are built-in Spark expressions (regex, split, cast): no Python
is involved in parsing.

Two readings of a feature string exist:

* *tokens* (``split_tokens``): cut at the first ``dim - 1`` single spaces,
  the remainder kept whole in the last token, padded with nulls;
* *values* (``parse_values``): split at every single space, exactly ``dim``
  tokens, each empty (read as 0) or a finite ASCII decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickguard.config import FEATURE_DIM

# One numeric token: optional sign, ASCII digits with an optional fraction,
# optional exponent.  Tabs, 'nan', 'inf', hex and non-ASCII digits fail.
NUMBER_PATTERN = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def good_features_pattern(dim: int = FEATURE_DIM) -> str:
    """Regex matching a whole feature string of exactly ``dim`` tokens."""
    token = f"(?:{NUMBER_PATTERN})?"
    return f"^{token}(?: {token}){{{dim - 1}}}\\z"


def split_tokens(features: Column, dim: int = FEATURE_DIM) -> Column:
    """Tokens of a feature string, cut at its first ``dim - 1`` spaces.

    Short strings are padded with nulls to ``dim`` elements and a null
    string gives ``dim`` nulls.  Spark's split limit counts pieces, so the
    limit is ``dim``.
    """
    pieces = F.split(features, " ", dim)
    pad = F.array_repeat(F.lit(None).cast("string"),
                         F.greatest(F.lit(0), F.lit(dim) - F.size(pieces)))
    nulls = F.array_repeat(F.lit(None).cast("string"), F.lit(dim))
    return F.coalesce(F.concat(pieces, pad), nulls)


# Characters a good feature string may contain.  Within them Spark's
# string-to-double cast accepts exactly the token grammar above, so a
# character check, a token count and the cast together decide validity
# (``good_features_pattern`` states the same rule as one expression).
FEATURE_CHARSET = r"^[-+0-9eE. ]*\z"


def parse_values(features: Column) -> Column:
    """Parse a feature string to ``array<double>``, empty tokens read as 0.

    Tokens that do not parse give null elements rather than failures.
    """
    # Put a 0 in every empty token with literal replaces: two passes turn any
    # run of spaces into " 0 0 ... ", then the ends and the empty string.
    once = F.replace(features, F.lit("  "), F.lit(" 0 "))
    inner = F.replace(once, F.lit("  "), F.lit(" 0 "))
    lead = F.when(inner.startswith(" ") | (inner == ""), F.concat(F.lit("0"), inner)).otherwise(inner)
    filled = F.when(lead.endswith(" "), F.concat(lead, F.lit("0"))).otherwise(lead)
    return F.split(filled, " ").try_cast("array<double>")


def parse_checked(features: Column, dim: int = FEATURE_DIM) -> Column:
    """The ``dim`` parsed values of a good feature string, else null.

    Good means: exactly ``dim`` space-separated tokens, each empty (read as
    0) or a finite ASCII decimal number.  The parse runs once per row: the
    finiteness check binds the parsed array through a one-element
    ``transform`` instead of repeating the expression.
    """
    spaces = F.length(features) - F.length(F.replace(features, F.lit(" "), F.lit("")))
    shaped = features.rlike(FEATURE_CHARSET) & (spaces == dim - 1)
    inf = F.lit(float("inf"))
    parsed = F.when(shaped, parse_values(features))
    return F.transform(
        F.array(parsed),
        lambda x: F.when(~F.exists(x, lambda v: v.isNull() | (F.abs(v) == inf)), x))[0]


def present(value: Column) -> Column:
    """Zero or one element: explode it to keep rows where ``value`` is not null.

    Exploding evaluates ``value`` once, where a filter on it would be
    pushed below the projection and evaluated a second time.
    """
    return F.explode(F.filter(F.array(value), lambda a: a.isNotNull()))


def valid_label(label: Column) -> Column:
    """True for the two classes 0 and 1; null for a null label.

    Kept as a bare ``IN`` so that filters on it reach the Parquet scan.
    """
    return label.isin(0, 1)


def feature_problem(features: Column, parsed: Column) -> Column:
    """Why a feature string is unusable, or null when ``parsed`` holds its values."""
    return (F.when(features.isNull(), F.lit("missing_features"))
            .when(parsed.isNull(), F.lit("bad_features")))
