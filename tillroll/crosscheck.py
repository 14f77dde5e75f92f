"""Reference SQL for validating query results against a second engine.

Each statement is in the ``sql`` directory next to its query, runs on DuckDB views named after the
raw tables, and favours clarity over performance. Two macros are supported: ``${name}`` inlines the
named statement, and ``exact_ratio(a, b)`` computes ``a / b`` rounded half away from zero to 2
decimal places, avoiding the rounding errors of DuckDB's double-precision division.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

_ARGUMENT = r"((?:[^(),]|\([^()]*\))+)"
_EXACT_RATIO = re.compile(rf"exact_ratio\({_ARGUMENT},{_ARGUMENT}\)")


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the reference SQL files, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def duckdb_sql(name: str) -> str:
    """Return the named statement as a self-contained query with all macros expanded."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    template = Template(_EXACT_RATIO.sub(_expand_exact_ratio, sql))
    subqueries = {ref: f"(\n{duckdb_sql(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)


def _expand_exact_ratio(call: re.Match) -> str:
    a, b = (
        f"(({operand.strip()})::DECIMAL(30, 3) * 1000)::HUGEINT"
        for operand in call.groups()
    )
    hundredths = f"sign({a}) * sign({b}) * ((200 * abs({a}) + abs({b})) // nullif(2 * abs({b}), 0))"
    return f"(({hundredths})::DECIMAL(30, 0) * 0.01)"
