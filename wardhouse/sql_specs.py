"""Reference DuckDB SQL that defines the expected query results. Tests compare the Spark jobs against it.

Each package keeps its specs in ``sql/<name>.sql``. They favor clarity and correctness over performance.
A spec can select from another by name and apply the macros below to a column as ``@macro(column)``.
"""

import re
from pathlib import Path

_SQL_DIRS = sorted(Path(__file__).parent.glob("*/sql"))

_WORD_BREAKS = r"\t-\r -&(-/:-<>-@\[-_{-~"
_DATE_PREFIX_PATTERN = r"^(\d{1,4})-(\d{1,2})-(\d{1,2})(\D|$)"
_YEAR, _MONTH, _DAY = (
    f"try_cast(regexp_extract($x, '{_DATE_PREFIX_PATTERN}', {group}) AS INT)"
    for group in (1, 2, 3)
)

_MACROS = {
    "title": (
        f"CASE WHEN $x = '' THEN '' ELSE array_to_string(list_transform(regexp_extract_all(lower($x), "
        f"'[^{_WORD_BREAKS}]+|[{_WORD_BREAKS}]+'), lambda word: upper(word[1]) || word[2:]), '') END"
    ),
    "date": r"CASE WHEN regexp_full_match($x, '\d{4}-\d\d-\d\d') AND $x >= '0001' THEN try_cast($x AS DATE) END",
    "timestamp": (
        r"CASE WHEN regexp_full_match($x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND $x >= '0001' "
        "THEN try_cast($x AS TIMESTAMP) END"
    ),
    "lenient_date": f"try(make_date(nullif({_YEAR}, 0), {_MONTH}, {_DAY}))",
    "number": r"CASE WHEN regexp_full_match($x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN trim($x) END",
    "integer": r"CASE WHEN regexp_full_match($x, '[+-]?\d+') THEN try_cast($x AS INT) END",
    "flag": "coalesce(upper($x) = 'Y', false)",
}


def render_sql_spec(name: str, *extra_dirs: Path) -> str:
    """Render a spec as a self-contained query over the input tables, with its dependencies included as CTEs."""
    spec_paths = {
        path.stem: path
        for sql_dir in (*_SQL_DIRS, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = spec_paths[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in spec_paths and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"@(\w+)\(([\w.]+)\)",
            lambda match: _MACROS[match[1]].replace("$x", match[2]),
            sql,
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
