"""Reference SQL, one ``.sql`` file per query, stating what the query returns in DuckDB.

Each file reads the stored tables as views under their own names. Tests run these against
the Spark queries on the same data.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
