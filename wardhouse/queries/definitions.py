"""Reference SQL implementations of the queries, in DuckDB's dialect.

They define the expected results that the Spark code is tested against and are not optimized for
performance. A file can declare dependencies on other files in its first line: `-- uses: a, b`.
"""

from functools import cache
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def definition(name: str) -> str:
    """Build a standalone query over the extract from `<name>.sql`, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_definition(name: str) -> bool:
    return name in _load_sql_definitions()


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for a definition and its transitive dependencies, in topological order."""
    sql = _load_sql_definitions()[name]
    first_line = sql.partition("\n")[0]
    dependencies = {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            dependencies |= _resolve_dependencies(dependency.strip())
    return dependencies | {name: sql}


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for subdir in files(__package__).iterdir()
        if subdir.is_dir()
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    }
