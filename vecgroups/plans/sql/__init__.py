"""Simple DuckDB SQL reference implementations of the jobs with their default parameters.

Each ``<job>.sql`` reads the input tables by name, and any of the CTEs defined in ``shared``.
CTEs that combine vectors read from ``vectors``, whose source is set by a ``-- vectors: <relation>``
directive. The statements enumerate every triple, so they only suit small datasets. The tests compare
their results with those of the Spark jobs.
"""

import re
from importlib.resources import files

_SUFFIX = ".sql"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(_read_sql_files(""))


def load_statement(name: str) -> str:
    """Load a job's SQL statement, including the shared CTEs it depends on."""
    return prepend_shared_ctes(_read_sql_files("")[name])


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query needs, in dependency order."""
    shared_ctes = _read_sql_files("shared")
    required_ctes = {}
    if directive := re.search(r"^-- vectors: (\w+)", query, re.MULTILINE):
        shared_ctes["vectors"] = f"SELECT * FROM {directive[1]}\n"

    def resolve_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", re.sub(r"--.*", "", sql)):
            if token in shared_ctes and token not in required_ctes:
                resolve_dependencies(shared_ctes[token])
                required_ctes[token] = f"{token} AS (\n{shared_ctes[token]})"

    resolve_dependencies(query)
    if not required_ctes:
        return query
    return "WITH " + ",\n".join(required_ctes.values()) + f"\nSELECT * FROM (\n{query})"


def _read_sql_files(subdir: str) -> dict[str, str]:
    sql_files = (
        file
        for file in (files(__name__) / subdir).iterdir()
        if file.name.endswith(_SUFFIX)
    )
    return {
        file.name.removesuffix(_SUFFIX): file.read_text(encoding="utf-8")
        for file in sql_files
    }
