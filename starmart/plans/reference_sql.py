"""DuckDB reference SQL of the queries, kept beside their code as ``.sql`` files.

Each file is a complete query over the source tables registered as views
under their own names (``postings``, ``posting_feed``, ...). A file whose
first line is ``-- with warehouse_tables`` is prefixed with the warehouse
tables (``warehouse_tables.sql``) as common table expressions. Tests run the
Spark query and this SQL over the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources

_MARKER = "-- with warehouse_tables"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Full SQL text of the reference query ``name``."""
    body = _read(name)
    if body.startswith(_MARKER):
        rest = body[len(_MARKER):].lstrip("\n")
        ctes = _read("warehouse_tables")
        rest = rest.strip()
        if rest.upper().startswith("WITH "):
            return f"WITH {ctes.strip()},\n{rest[5:]}"
        # A query may add tables of its own, starting with a comma.
        return f"WITH {ctes.strip()}\n{rest}"
    return body


def with_warehouse_tables(select: str) -> str:
    """A query over the warehouse tables of the postings (as common table expressions)."""
    return f"WITH {_read('warehouse_tables').strip()}\n{select}"


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "warehouse_tables.sql")
