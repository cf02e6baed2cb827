"""Reference DuckDB SQL that defines each job's expected output, using the same table names.

The SQL files live next to the job code. They favour readability over speed, and the tests compare each job
with its reference statement. A ``${name}`` placeholder expands to the statement in ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", text)
