"""Plain-SQL statements of what the jobs return, for cross-checking.

Next to several operator modules lies a ``.sql`` file that states the same
result in portable SQL over the input tables, registered as views under their
own names (``readings``, ``areas``, ...). Tests run it on an independent SQL
engine and compare. ``@name@`` inlines the statement ``name.sql`` as a
subquery; ``@silver@`` stands for the silver rows of ``silver_rows.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = ("operators", "plans", "sources", "streaming")
# Statements that only serve as building blocks of others.
_PARTS = {"silver_rows", "accepted_silver_rows"}


def statement(name: str) -> str:
    """The SQL statement ``<name>.sql`` with its ``@part@`` references inlined."""
    for folder in _FOLDERS:
        path = _HERE / folder / f"{name}.sql"
        if path.exists():
            text = path.read_text()
            break
    else:
        raise KeyError(name)

    return inlined(text)


def inlined(text: str) -> str:
    """SQL text without its comments and with its ``@part@`` references replaced by statements."""
    def part(match: re.Match) -> str:
        return f"({statement('silver_rows' if match.group(1) == 'silver' else match.group(1))})"

    # Full-line comments document the files; the statement itself goes without them.
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"@(\w+)@", part, text).strip().rstrip(";")


def available() -> list[str]:
    """Names of all SQL statements shipped with the library."""
    return sorted(p.stem for f in _FOLDERS for p in (_HERE / f).glob("*.sql")
                  if p.stem not in _PARTS)
