"""DuckDB reference queries that define each job's expected output, written for clarity rather than scale.

The tests compare each job with the query of the same name. A query may depend on others,
which it declares in a `-- uses:` line.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Return all queries keyed by name, each with its transitive dependencies included as CTEs."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    dependencies = {
        name: [dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")]
        for name, sql in sql_by_name.items()
    }
    ctes_by_query: dict[str, list[str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        ctes_by_query[name] = list(
            dict.fromkeys(
                [
                    *(cte for dep in dependencies[name] for cte in ctes_by_query[dep]),
                    name,
                ]
            )
        )
    return {
        name: "WITH "
        + ",\n".join(f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})" for cte in ctes)
        + f"\nFROM {name}"
        for name, ctes in sorted(ctes_by_query.items())
    }
