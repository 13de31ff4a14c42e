"""Reference SQL for the queries whose result plain SQL can state exactly.

Each ``sql/<query>.sql`` file computes, in straightforward single-node SQL
over the tables registered as views under their own names, what the Spark
query of the same name returns. The files serve as an independent statement
of the result for tests; the Spark jobs never run them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(query: str) -> str:
    """The reference SQL text for ``query``."""
    return resources.files(__package__).joinpath("sql", f"{query}.sql").read_text("utf-8")


def reference_sql_queries() -> list[str]:
    """Names of all queries that have reference SQL, sorted."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
