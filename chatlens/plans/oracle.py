"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<name>.sql`` file answers the query of the same name over the
input tables registered as views under their table names.  Shared pieces
live in ``sql/parts`` and are pulled in with ``{{part}}``.  The SQL is an
independent statement of the rules, used to check the Spark plans.
"""

from __future__ import annotations

import re
from importlib import resources

_PART = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str, parts: dict[str, str]) -> str:
    while _PART.search(text):
        text = _PART.sub(lambda m: parts[m.group(1)].strip(), text)
    return text


def oracle_queries() -> dict[str, str]:
    folder = resources.files("chatlens.plans") / "sql"
    parts = {p.name[:-4]: p.read_text(encoding="utf-8")
             for p in (folder / "parts").iterdir() if p.name.endswith(".sql")}
    return {p.name[:-4]: _expand(p.read_text(encoding="utf-8"), parts)
            for p in folder.iterdir() if p.name.endswith(".sql")}
