"""The ``.sql`` files beside the jobs, which state the same results in plain DuckDB SQL.

They are written for clarity, not for scale, and serve as a second opinion in the tests. In a file,
``@name`` stands for the statement in ``name.sql``, and ``@name(column)`` for the expression in
``name.sql`` with that column in place of ``$1``.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\((\w+)\))?")


def load_statement(name: str, column: str | None = None) -> str:
    """The self-contained SQL of ``<name>.sql``, over views named like the loaded tables."""
    [file] = Path(__file__).parent.rglob(f"{name}.sql")
    text = file.read_text(encoding="utf-8")
    if column:
        text = text.replace("$1", column)
    return _INCLUDE_PATTERN.sub(
        lambda include: f"(\n{load_statement(*include.groups())})", text
    )
