"""Load the `.sql` files next to the jobs, which are independent DuckDB reference implementations.

They document each job's output, and the tests compare every job against its reference query. Each
file contains one query over the input tables. A `-- uses: a, b` line makes the results of `a.sql`
and `b.sql` available as CTEs with those names.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Return the SQL in the package's `<name>.sql` file, including its dependencies."""
    return prepend_dependency_ctes(_read_sql_file(name))


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{query})" for name, query in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            query = _read_sql_file(name)
            dependencies |= _resolve_dependencies(query) | {name: query}
    return dependencies


def _read_sql_file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return path.read_text(encoding="utf-8")
