"""Independent reference implementations in DuckDB SQL, used to validate query results.

`<topic>/<name>.sql` defines the expected result of query `<name>`, using views named after the dataset's tables.
The statements favour clear correctness over performance. They may use the macros below and reference the
relations in `shared/`, which are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

PLANS_DIR = Path(__file__).parent
SHARED_SQL_DIR = PLANS_DIR / "shared"

# Expansion templates for macro calls such as whole(municipio); @ is the argument placeholder.
SQL_MACROS = {
    "whole": "CASE WHEN regexp_full_match(@, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(@) AS BIGINT) END",
    "amount": """CASE WHEN is_amount(@) AND isfinite(TRY_CAST(replace(@, ',', '.') AS DOUBLE))
        THEN TRY_CAST(replace(@, ',', '.') AS DOUBLE) END""",
    "truncated": """CASE WHEN is_amount(@)
        THEN TRY_CAST(regexp_extract(@, '-') || '0' || regexp_extract(@, '^[ +-]*([0-9]*)', 1) AS BIGINT) END""",
    "is_amount": "regexp_full_match(@, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *')",
    "month_of": """CASE WHEN regexp_full_match(@::VARCHAR, '[1-9][0-9]{3}(0[1-9]|1[0-2])')
        THEN try_strptime(@::VARCHAR, '%Y%m')::DATE END""",
    "folded": """strip_accents(translate(
        replace(replace(replace(replace(replace(@, 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'),
        'øØªº–‘’“”' || chr(160), 'oOao-' || chr(39) || chr(39) || '"" '))""",
    "field": "nullif(fields[list_position(names, @)], '')",
    "sheet_label": "SELECT label_text FROM sheet_labels WHERE domain_name = '@' AND code_text = @",
    "document_label": "SELECT label_text FROM document_labels WHERE domain_name = '@' AND code_text = @",
}


def all_statements() -> dict[str, str]:
    """Return each reference statement as a self-contained SELECT, keyed by query name."""
    paths = (
        path
        for path in sorted(PLANS_DIR.glob("*/*.sql"))
        if path.parent != SHARED_SQL_DIR
    )
    return {path.stem: _prepend_shared_ctes(_read_sql(path)) for path in paths}


def _read_sql(path: Path) -> str:
    sql = path.read_text("utf-8")
    for name, template in SQL_MACROS.items():
        sql = re.sub(
            rf"\b{name}\(([^()]+)\)", "(" + template.replace("@", r"\1") + ")", sql
        )
    return sql


def _prepend_shared_ctes(statement: str) -> str:
    cte_sql = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_shared_ctes(statement).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if cte_sql else statement


def _resolve_shared_ctes(statement: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that `statement` references, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        if (path := SHARED_SQL_DIR / f"{name}.sql").exists():
            ctes |= _resolve_shared_ctes(_read_sql(path)) | {name: _read_sql(path)}
    return ctes
