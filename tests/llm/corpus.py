"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\u00a0cödé\u2028 ΟΔΟΣ e\u0301 😀\x1c漢字\0",
    "again again again again\n\nagain\nagain\n \n \n",
]
# Extra column names that collide with intermediate or output columns, or need escaping.
CLASHING_COLUMNS = (
    "given",
    "id",
    "kept",
    "size",
    "uses",
    "words",
    "digest",
    "score",
    "spans",
    "_salt",
    "a.b`c",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    seed: int, num_words: int, stopwords: str = "the of and to a in"
) -> str:
    """Generate text that mixes stopwords with random six-letter words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(stopwords.split())
            if rng.random() < 0.4
            else "".join(rng.choices("aeinrst", k=6))
        )
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    columns = ("doc_id", "text", "lang", "source")
    return create_local_df(
        spark, (dict(zip(columns, row)) for row in rows), DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    escaped_names = (name.replace("`", "``") for name in CLASHING_COLUMNS)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in escaped_names))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
