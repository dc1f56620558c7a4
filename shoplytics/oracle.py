"""DuckDB SQL statements that state what the jobs return, for testing them.

Each statement reads the input tables as views named after them
(``order_lines``, ``campaigns``, ...). They live beside the plans they check;
this module only collects them by job name.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job that has one."""
    from shoplytics.plans import sql_checks

    return dict(sql_checks.ORACLE_SQL)
