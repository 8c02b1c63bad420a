"""Reference implementations of the queries, in plain DuckDB SQL over a snapshot's tables.

A query's statement is ``sql/<name>.sql`` in its package. The statements favour clarity over
performance, and the tests validate the Spark jobs against them. A statement may start with
``-- uses: a, b as c`` to include ``a.sql`` and ``b.sql`` as the CTEs a and c.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_relations(statement: str, alias: str) -> dict[str, str]:
    directives = re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
    relations: dict[str, str] = {}
    for dependency in (entry for line in directives for entry in line.split(", ")):
        dep_name, _, dep_alias = dependency.partition(" as ")
        relations |= _resolve_relations(
            _load_statements()[dep_name], dep_alias or dep_name
        )
    return relations | {alias: statement}


def build_self_contained_sql(statement: str) -> str:
    """Return the statement with all of its dependencies included as CTEs."""
    relations = _resolve_relations(statement, "result")
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in relations.items())
    return f"WITH {ctes}\nSELECT * FROM result"


def get_query_sql(query: Callable) -> str | None:
    """Return a query function's self-contained SQL, or ``None`` if it is nondeterministic."""
    statement = _load_statements().get(query.__name__)
    return statement and build_self_contained_sql(statement)
