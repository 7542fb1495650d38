"""Row generators: lines to tokens, comma fields, record payloads and unit weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8, java_split


def split_words(
    df: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = (),
    word_col: str = "word",
    pos_col: str | None = None,
    delimiter: str = " ",
) -> DataFrame:
    """One row per piece of ``line_col`` between single delimiters (Java split rules).

    ``keep`` columns are carried to every token row; ``pos_col`` adds the
    0-based position of the token in its line.  A null line gives no tokens.
    """
    pieces = java_split(F.col(line_col), delimiter)
    cols = [F.col(c) for c in keep]
    if pos_col is None:
        return df.select(*cols, F.explode(pieces).alias(word_col))
    return df.select(*cols, F.posexplode(pieces).alias(pos_col, word_col))


def split_fields(
    df: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = (),
    field_col: str = "field",
    pos_col: str | None = None,
) -> DataFrame:
    """One row per comma-separated field; quotes and spaces are ordinary characters."""
    return split_words(df, line_col, keep, field_col, pos_col, delimiter=",")


def record_values(records: DataFrame, keep: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """Drop a record's key and keep its value as decoded text (null for a tombstone)."""
    return records.select(*[F.col(c) for c in keep], decode_utf8("value").alias(line_col))


def unit_weights(tokens: DataFrame, weight_col: str = "cnt", as_record: bool = False) -> DataFrame:
    """Give every token weight 1, as a number or as the record ``(value=1, is_updated=false)``."""
    if as_record:
        return tokens.withColumn(
            weight_col,
            F.struct(F.lit(1).cast("bigint").alias("value"), F.lit(False).alias("is_updated")),
        )
    return tokens.withColumn(weight_col, F.lit(1).cast("bigint"))
