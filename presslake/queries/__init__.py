"""Jobs over the stored tables, one function per job: ``fn(spark, tables_dir) -> DataFrame``.

Some jobs also have a statement of their result in plain SQL (``sql/<job>.sql``), written for
an embedded SQL engine over the same tables and used to check the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to the SQL text that states its result.

    A statement whose first line reads ``-- over: <name>, <name>...`` is given the shared
    statements ``sql/shared/<name>.sql`` as named subqueries in front of it, in that order.
    """
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        text = path.read_text(encoding="utf-8")
        first = text.splitlines()[0] if text else ""
        if first.startswith("-- over:"):
            names = [n.strip() for n in first.split(":", 1)[1].split(",")]
            parts = [f"{n} AS (\n{(SQL_DIR / 'shared' / f'{n}.sql').read_text(encoding='utf-8')}\n)" for n in names]
            text = "WITH " + ",\n".join(parts) + "\n" + text
        out[path.stem] = text
    return out
