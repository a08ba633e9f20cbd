"""Reference SQL queries that define each job's expected output for the tests.

Each query lives in the `sql` folder next to its job and is written for DuckDB, favouring simplicity
over scalability. A file can declare dependencies on other files in a `-- uses:` line, and can call
the upper-case macros below on columns.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SPACE = r"[ \t\n\v\f\r]*"
_NUMBER = rf"regexp_extract(@1, '^{_SPACE}([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_SPACE}$', 1)"
_DATE = rf"regexp_extract(@1, '^{_SPACE}(\d\d\d\d-\d\d-\d\d)([ T]|{_SPACE}$)', 1)"

# SQL template for each macro; `@1` and `@2` are placeholders for its arguments.
_MACROS = {
    "NUMBER": f"nullif(nullif(try_cast({_NUMBER} AS DOUBLE), 'inf'), '-inf')",
    "WHOLE": f"try_cast(round(try_cast({_NUMBER} AS DECIMAL(38, 18))) AS BIGINT)",
    "DATE_IN": f"try_cast({_DATE} AS DATE)",
    "STRIP": r"regexp_replace(@1, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')",
    # Unicode upper-cases the sharp s to two letters, which DuckDB's `upper` doesn't do.
    "STANDARD": "upper(replace(trim(@1, ' '), 'ß', 'ss'))",
    "DATE_ID": "CAST(year(@1) * 100 + month(@1) AS INTEGER)",
    # Keep 15 significant digits to drop floating-point error, so exact halves round away from zero.
    "PER_RATE": (
        "CASE WHEN @2 > 0 THEN "
        "CAST(round(CAST(printf('%.15g', @1 / @2) AS DECIMAL(38, 15)), 2) AS DOUBLE) END"
    ),
    "PRESSURE": "if(@1 > 5 AND @2 < 40000, 'High', if(@1 > 2, 'Moderate', 'Low')) || ' Pressure'",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w., ]+)\)")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _expand_macro(call: re.Match) -> str:
    columns = call[2].split(", ")
    return re.sub(
        r"@(\d)", lambda placeholder: columns[int(placeholder[1]) - 1], _MACROS[call[1]]
    )


def has_specification(name: str) -> bool:
    return name in _files()


def render_specification(name: str) -> str:
    """Render a self-contained SQL query over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = _MACRO_CALL.sub(_expand_macro, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
