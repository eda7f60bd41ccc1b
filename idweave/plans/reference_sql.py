"""Reference SQL for DuckDB, used by the tests to check the Spark jobs.

``sql/<job>.sql`` holds the final SELECT of the job of that name; the shared
definitions it builds on (bronze tables, swap paths, the current mapping, a
refresh-by-refresh replay of the history, enrichment and gold tables) live
in the ``sql/_*.sql`` fragments and are prepended as one WITH RECURSIVE
clause.  The raw tables are expected as views under their own names.  The SQL
is written for clarity -- the history replays every refresh run one by one
-- not for speed.
"""

from __future__ import annotations

from importlib import resources


def _folder():
    return resources.files("idweave.plans") / "sql"


def shared_definitions() -> str:
    parts = sorted((p for p in _folder().iterdir() if p.name.startswith("_") and p.name.endswith(".sql")),
                   key=lambda p: p.name)
    body = "".join(p.read_text() for p in parts).rstrip().rstrip(",")
    return "WITH RECURSIVE\n" + body + "\n"


def reference_sql() -> dict[str, str]:
    prelude = shared_definitions()
    out = {}
    for entry in sorted(_folder().iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            text = entry.read_text()
            if text.upper().startswith("WITH "):
                out[entry.name[:-4]] = prelude.rstrip() + ",\n" + text[5:]
            else:
                out[entry.name[:-4]] = prelude + text
    return out
