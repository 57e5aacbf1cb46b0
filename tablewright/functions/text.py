"""Text splitting and tokenizing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java_regex_literal(sep: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def split_literal(col: Column, sep: str) -> Column:
    """Split text at every occurrence of the one-character ``sep``.

    Follows the JVM's ``String.split``: trailing empty parts are dropped, so
    ``"a,,b,,"`` gives ``["a", "", "b"]`` and ``",,"`` gives ``[]``; the empty
    text gives ``[""]``; leading and inner empty parts stay.  Null gives null.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    esc = _java_regex_literal(sep)
    trimmed = F.rtrim(col, F.lit(sep))
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, esc, -1))
    )


def space_tokens(line: Column) -> Column:
    """Words of a line cut at single spaces, case and punctuation kept."""
    return split_literal(line, " ")


# Characters that are not ASCII letters, ASCII digits or underscore.
_NON_WORD = "[^a-z0-9_]+"


def word_tokens(line: Column) -> Column:
    """Lower-cased ASCII word tokens: runs of [a-z0-9_], empty pieces dropped."""
    parts = F.split(F.lower(line), _NON_WORD, -1)
    return F.filter(parts, lambda t: t != "")


def strip_quotes(col: Column) -> Column:
    """Remove every single quote."""
    return F.translate(col, "'", "")


def format_record(sep: str, *cols: Column) -> Column:
    """Join values with ``sep``, writing a null value as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


def python_split_literal(text: str | None, sep: str) -> list[str] | None:
    """Plain-Python form of :func:`split_literal`, used to check small inputs."""
    if text is None:
        return None
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_word_tokens(text: str) -> list[str]:
    """Plain-Python form of :func:`word_tokens`."""
    return [t for t in re.split(_NON_WORD, text.lower()) if t]


def register_word_tokens(spark, name: str = "word_tokens") -> str:
    """Register the SQL table function ``name(line)`` -> ``(token, one)``.

    One row per lower-cased ASCII word token of the line, ``one`` always 1;
    use it with ``LATERAL``: ``SELECT t.token FROM lines, LATERAL name(value) t``.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING) "
        "RETURNS TABLE (token STRING, one INT) RETURN "
        "SELECT token, 1 AS one FROM "
        f"(SELECT explode(filter(split(lower(line), '{_NON_WORD}', -1), t -> t != '')) AS token)"
    )
    return name
