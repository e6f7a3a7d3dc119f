"""The bit rule: turning crews' yes/no cells into 0/1.

Per packet and bit column, the cells decide the vocabulary: ``TRUE``/``FALSE``
when some cell is exactly one of those, else ``Y``/``N`` when some cell is
exactly one of those.  With a vocabulary, per cell and first match winning:
when the column also holds a bare ``0`` anywhere in the packet, text
containing ``0`` is 0; text containing the true word is 1; text containing
the false word is 0.  Left-over ``0``/``1`` cells are 0/1, null stays null and
anything else is rejected.  Matching is case-sensitive.

The vocabulary is an aggregate per packet (one small row per packet and
column, combined map-side), joined back to the cells; no packet's rows are
ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sagebrush.functions.text import na_to_null

TRUE_FALSE = ("TRUE", "FALSE")
YES_NO = ("Y", "N")


def _flag(name: str, field: str) -> str:
    return f"_{name}__{field}"


def vocabulary_flags(df: DataFrame, fields: Sequence[str],
                     key: Sequence[str] = ("packet_id",)) -> DataFrame:
    """One row per ``key`` with ``has_true_false``, ``has_yes_no`` and
    ``has_zero`` flags for every bit field (cells read through NA tokens)."""
    aggs = []
    for f in fields:
        c = na_to_null(F.col(f))
        aggs += [
            F.coalesce(F.bool_or(c.isin(*TRUE_FALSE)), F.lit(False)).alias(_flag("tf", f)),
            F.coalesce(F.bool_or(c.isin(*YES_NO)), F.lit(False)).alias(_flag("yn", f)),
            F.coalesce(F.bool_or(c == "0"), F.lit(False)).alias(_flag("zero", f)),
        ]
    return df.groupBy(*key).agg(*aggs)


def flag_columns(field: str) -> tuple[Column, Column, Column]:
    """Columns ``(has_true_false, has_yes_no, has_zero)`` of a field, as added
    by joining :func:`vocabulary_flags`."""
    return (F.col(_flag("tf", field)), F.col(_flag("yn", field)),
            F.col(_flag("zero", field)))


def flag_names(fields: Sequence[str]) -> list[str]:
    return [_flag(k, f) for f in fields for k in ("tf", "yn", "zero")]


def bit_value(cell: Column, has_tf: Column, has_yn: Column,
              has_zero: Column) -> tuple[Column, Column]:
    """``(value, failed)`` of one bit cell (already read through NA tokens)."""
    vocab = has_tf | has_yn
    true_word = F.when(has_tf, F.lit("TRUE")).otherwise(F.lit("Y"))
    false_word = F.when(has_tf, F.lit("FALSE")).otherwise(F.lit("N"))
    value = (F.when(cell.isNull(), F.lit(None))
             .when(vocab & has_zero & cell.contains("0"), F.lit(0))
             .when(vocab & cell.contains(true_word), F.lit(1))
             .when(vocab & cell.contains(false_word), F.lit(0))
             .when(cell == "1", F.lit(1))
             .when(cell == "0", F.lit(0))
             .cast("int"))
    return value, cell.isNotNull() & value.isNull()
