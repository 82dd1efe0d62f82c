"""Reference DuckDB SQL for each job, stored in the `sql` directory next to the job's code.

The statements are written for clarity rather than scale, and the tests compare every job with its statement.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str | Path) -> str:
    """Load a SQL statement by name or path, prepending its `-- uses:` dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _resolve(name if isinstance(name, Path) else _files()[name], ctes)
    if not ctes:
        return body
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def list_statement_names() -> list[str]:
    return sorted(_files())


def _resolve(file: Path, ctes: dict[str, str]) -> str:
    sql = file.read_text(encoding="utf-8")
    dependencies = [
        name
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
        for name in line[len(_USES_DIRECTIVE) :].split()
    ]
    for name in dependencies:
        if name not in ctes:
            ctes[name] = _resolve(_files()[name], ctes)
    return sql


@cache
def _files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
