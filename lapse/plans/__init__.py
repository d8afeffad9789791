"""Jobs over the raw tables: each takes a SparkSession and the folder of the tables.

Reference SQL for a job, where SQL can state its result, lives in
:mod:`lapse.plans.reference`: DuckDB SQL over views named like the raw
tables.  Tests compare the jobs with it.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    from lapse.plans.reference import REFERENCE_SQL

    return dict(REFERENCE_SQL)
