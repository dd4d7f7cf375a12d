"""JSON Lines review records: parsing, validation and encoding.

A review line is valid when it is one JSON object whose ``points`` is a JSON
integer.  Other fields that are missing read as null and extra fields are
ignored.  Parsing uses Spark's ``from_json`` with a declared schema; the only
second look at the text (``get_json_object``) runs just for the rare lines
whose points failed to convert, to tell a missing value from a wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.schemas import REVIEW_COLUMNS, REVIEW_FIELDS

MALFORMED = "malformed"
POINTS_MISSING = "points_missing"
POINTS_NOT_INTEGER = "points_not_integer"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_review(value: str | Column = "value") -> Column:
    """Struct of the seven review fields, or null unless the text is exactly one
    JSON object; a field whose JSON value does not fit its type is null, the
    others are kept.

    The text is parsed as the only element of an array with something after it,
    so that text behind the object, a second object or an unclosed one shows.
    """
    framed = F.concat(F.lit('{"r":['), _col(value), F.lit('],"end":1}'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    whole = F.from_json(framed, f"r array<struct<{_fields()}>>, end int", options)
    # The one-element array names the parsed text, so that it is parsed only once.
    return F.transform(
        F.array(whole), lambda x: F.when((x["end"] == 1) & (F.size(x["r"]) == 1), x["r"][0])
    )[0]


def _fields() -> str:
    return ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in REVIEW_FIELDS.fields)


def is_blank(value: str | Column = "value") -> Column:
    """True for an empty line or one of white space only (a trailing
    carriage return included)."""
    return F.coalesce(_col(value).rlike(r"^\s*$"), F.lit(True))


def invalid_reason(
    value: str | Column = "value", parsed: str | Column = "review"
) -> Column:
    """Why a non-blank line is not a valid review, or null when it is valid.

    ``malformed`` when the line is not one JSON object; otherwise
    ``points_missing`` when points is absent or null; otherwise
    ``points_not_integer`` for a fraction, text or any other non-integer.

    The second look at the text runs only for the rare objects without integer
    points.
    """
    v = _col(value)
    points = _col(parsed).getField("points")
    return (
        F.when(points.isNotNull(), F.lit(None).cast("string"))
        .when(_col(parsed).isNull(), F.lit(MALFORMED))
        .when(F.get_json_object(v, "$.points").isNull(), F.lit(POINTS_MISSING))
        .otherwise(F.lit(POINTS_NOT_INTEGER))
    )


def encode_review(*columns: str) -> Column:
    """One JSON object per row with the review fields, nulls written as null."""
    names = list(columns) or REVIEW_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})


def step_from_file_name(file_name: str | Column = "file_name") -> Column:
    """The step encoded as the two digits before ``.json`` in a file name."""
    return F.regexp_extract(_col(file_name), r"(\d{2})\.json$", 1).try_cast("bigint")
