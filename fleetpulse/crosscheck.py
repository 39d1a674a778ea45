"""Reference SQL queries for validating each job's output with DuckDB.

The queries are stored next to the jobs as ``.sql`` files. They deliberately use naive joins and
windows over entire groups so that they stay independent of the jobs' implementations. They expect
one view per source table and assume the default settings.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_expected_sql(query_name: str) -> str:
    """Load ``<query_name>.sql`` as a runnable query, including the shared views."""
    return prepend_shared_views(_load_sql_template(query_name))


def prepend_shared_views(query: str) -> str:
    """Prepend the CTEs in ``shared_views.sql`` so that ``query`` can reference them."""
    views = (_PACKAGE / "operators" / "shared_views.sql").read_text(encoding="utf-8")
    return f"WITH\n{views}SELECT * FROM (\n{query})"


def _load_sql_template(query_name: str) -> str:
    """Read ``<query_name>.sql``, recursively replacing each ``${other}`` with the query in ``other.sql``."""
    (path,) = _PACKAGE.rglob(f"{query_name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _load_sql_template(match[1]),
        path.read_text(encoding="utf-8"),
    )
