"""Reference implementations of the queries in DuckDB SQL, used for expected results in tests.

The statements favour being easy to verify over performance. A ``-- uses: a, b`` line lists the
files of shared common table expressions (CTEs) that a statement depends on.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_expected_sql(name: str) -> str:
    """Load the reference SQL for query ``name``, including any shared CTEs it uses."""
    statement = _read_sql(name)
    match = _USES_PATTERN.search(statement)
    return (
        with_shared_expressions(statement, *match[1].split(", "))
        if match
        else statement
    )


def with_shared_expressions(statement: str, *cte_files: str) -> str:
    """Wrap ``statement`` in a query that defines the shared CTEs from ``cte_files``."""
    ctes = ",\n".join(_read_sql(name) for name in cte_files)
    return f"WITH\n{ctes}\nSELECT * FROM (\n{statement}\n)"


def _read_sql(name: str) -> str:
    return (
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    )
