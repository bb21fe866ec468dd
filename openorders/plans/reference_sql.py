"""Reference SQL (DuckDB dialect) that states what a job returns.

Each ``sql/<name>.sql`` file is an independent, set-based statement of one job's
result over the same tables, used to test the Spark plans. A file may start with
``-- uses: a, b`` to prepend shared fragments from ``sql/fragments`` in order, and
``-- source: rel`` to run the line fragments over relation ``rel`` instead of
``export_lines``. Each piece opens with ``WITH`` or ``,``; pieces are joined into
one statement.
"""

from __future__ import annotations

import os

from openorders.functions.text import NON_WS_CLASS, WS_CLASS

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _opening(piece: str, first: bool) -> str:
    """Make a piece open with WITH when it comes first and with a comma otherwise."""
    lines = piece.splitlines()
    for i, line in enumerate(lines):
        stripped = line.strip()
        if not stripped or stripped.startswith("--"):
            continue
        if stripped.upper().startswith("WITH") and not first:
            lines[i] = line.replace("WITH", ",", 1)
        elif stripped.startswith(",") and first:
            lines[i] = line.replace(",", "WITH", 1)
        break
    return "\n".join(lines)


def reference_sql(name: str) -> str:
    body = _read(os.path.join(SQL_DIR, f"{name}.sql"))
    fragments, source = [], "export_lines"
    for line in body.splitlines():
        if line.startswith("-- uses:"):
            fragments += [f.strip() for f in line[len("-- uses:"):].split(",")]
        elif line.startswith("-- source:"):
            source = line[len("-- source:"):].strip()
    pieces = [_read(os.path.join(SQL_DIR, "fragments", f"{f}.sql")) for f in fragments]
    pieces = [_opening(p, i == 0) for i, p in enumerate(pieces)]
    pieces.append(_opening(body, not pieces) if body.lstrip().startswith((",", "--")) else body)
    text = "\n".join(pieces)
    return (text.replace("{SRC}", source).replace("{NWS}", NON_WS_CLASS)
            .replace("{WS}", WS_CLASS))
