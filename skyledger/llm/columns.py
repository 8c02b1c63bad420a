"""Column helpers that let operators accept any input schema.

Input columns are packed into a single ``given`` struct so their names cannot collide with
intermediate columns. A result column replaces any input column with the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only, since that is all Java's \s matches.
WORD_PATTERN = r"\S+"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def pack_columns(
    rows: DataFrame, columns: Sequence[str] | None = None, /, **inputs: Column
) -> DataFrame:
    """Pack ``columns`` (all by default) into the ``given`` struct and add the operator's inputs."""
    packed = F.struct(*map(column, columns or rows.columns)).alias("given")
    return rows.select(packed, *(value.alias(name) for name, value in inputs.items()))


def unpack_columns(
    rows: DataFrame, /, *result_columns: str, **expressions: str
) -> DataFrame:
    """Unpack ``given``, then append ``result_columns`` and any ``name="SQL expression"`` columns.

    The whole struct is expanded at once. Spark would push individual field accesses down through
    every upstream generator, which can produce an invalid plan when there are many of both.
    """
    outputs = {name: name for name in result_columns} | expressions
    fields = rows.schema["given"].dataType.names
    aliases = {f"given_{index}": name for index, name in enumerate(fields)}
    return rows.select("*", F.inline(F.array("given")).alias(*aliases)).select(
        *(
            F.col(alias).alias(name)
            for alias, name in aliases.items()
            if name.lower() not in outputs
        ),
        *(F.expr(expression).alias(name) for name, expression in outputs.items()),
    )


def with_columns_evaluated_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark would otherwise inline them into downstream filters and array function lambdas, for
    example re-splitting a text for each of its words. A generator acts as a barrier to inlining.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
