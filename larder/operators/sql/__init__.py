"""Reference SQL (DuckDB dialect) stating what several operators return.

Each ``<name>.sql`` file computes one result directly over the stored tables,
registered as views under their table names. Tests compare the Spark operators
with these statements. ``{other}`` inside a file is replaced by the text of
``other.sql``, so shared steps (such as label parsing) are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        inner = m.group(1)
        if (_DIR / f"{inner}.sql").exists():
            body = reference_sql(inner)
            return "\n".join(line for line in body.splitlines() if not line.startswith("--"))
        return m.group(0)

    return re.sub(r"\{([a-z_]+)\}", expand, text)
