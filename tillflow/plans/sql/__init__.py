"""DuckDB reference queries that independently compute each plan's expected result.

The queries read the same tables as the plans and favour readability over performance. Files
prefixed with an underscore contain shared CTEs, which are prepended to any query that references
them. A ``{plan_name}`` placeholder expands to that plan's query.
"""

import re
from importlib.resources import files

# Listed in dependency order: each CTE may reference those before it.
_SHARED_CTES = ("sales", "decoded", "topic_sales")


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name[:-4]
        for name in filenames
        if name.endswith(".sql") and not name.startswith("_")
    )


def build_expected_sql(plan_name: str) -> str:
    """Build a plan's reference query, including the shared CTEs it depends on."""
    query = _expand_plan_references(plan_name)
    ctes: list[str] = []
    for cte_name in reversed(_SHARED_CTES):
        if re.search(rf"\b{cte_name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{cte_name} AS (\n{_read_sql(f'_{cte_name}')})")
    if not ctes:
        return query
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})"


def _expand_plan_references(plan_name: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({_expand_plan_references(match[1])})",
        _read_sql(plan_name),
    )


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
