"""DuckDB reference queries used to validate the results of the Spark jobs.

Each package stores its definitions in ``sql/<name>.sql``. They favour easily verified logic over
scalability. A definition can reference source tables and other definitions by name. A directive
such as ``-- clean_loan := distinct_loans`` substitutes the second name for the first throughout
the definition's upstream dependencies.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- (\w+) := (\w+)$", re.MULTILINE)


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def definition_sql(name: str) -> str:
    """Build a self-contained query for a definition, inlining its dependencies as CTEs."""
    sql = definitions()[name]
    substitutions = dict(_SUBSTITUTION_PATTERN.findall(sql))
    ctes: dict[str, str] = {}

    def add_dependencies(query: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(query):
            if (
                dependency in ctes
                or dependency in substitutions
                or dependency not in definitions()
            ):
                continue
            body = definitions()[dependency]
            if _SUBSTITUTION_PATTERN.search(body):
                body = definition_sql(dependency)
            else:
                add_dependencies(body)
            ctes[dependency] = body

    # Define all replacements before shadowing any name, so substitutions don't affect each other.
    for original, replacement in substitutions.items():
        ctes[f"new_{original}"] = definition_sql(replacement)
    for original in substitutions:
        ctes[original] = f"SELECT * FROM new_{original}\n"
    add_dependencies(sql)
    if not ctes:
        return sql
    clauses = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{sql})\n"
