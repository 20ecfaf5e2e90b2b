"""Independent DuckDB SQL reference implementations that the tests compare with the named queries.

Each file contains one query over the input tables. A ``-- uses: a, b`` directive on the first line includes other
files as CTEs with those names, and ``a as b`` substitutes file ``a`` for ``b`` in everything that follows. The SQL
favours readability over performance.
"""

import re
from importlib.resources import files

USES_PATTERN = re.compile(r"-- uses: (.*)")


def has_sql(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Return the named query as self-contained SQL, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        file_stem, _, alias = reference.partition(" as ")
        sql = (files(__name__) / f"{file_stem}.sql").read_text(encoding="utf-8")
        uses_match = USES_PATTERN.match(sql)
        for dependency in uses_match.group(1).split(", ") if uses_match else ():
            if dependency not in ctes:
                add_cte(dependency)
        ctes[alias or file_stem] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
