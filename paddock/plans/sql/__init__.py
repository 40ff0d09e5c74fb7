"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each file computes one job's result from the raw tables, registered as views
under their table names. Files starting with ``_`` are shared fragments; a
``{{name}}`` placeholder stands for the fragment ``_name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _fragment(name: str) -> str:
    text = (_HERE / f"_{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def _expand(text: str) -> str:
    while True:
        expanded = _PLACEHOLDER.sub(lambda m: _fragment(m.group(1)), text)
        if expanded == text:
            return text
        text = expanded


def reference_sql(name: str) -> str:
    return _expand((_HERE / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
