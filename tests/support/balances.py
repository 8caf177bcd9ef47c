"""Row-by-row reference implementations of a dataset's balance series."""

import re
from datetime import date

from jobtide.plans.statements import all_statements
from tests.support import duck
from tests.support.frames import read_table_rows
from tests.support.statistics import Series, build_monthly_series


def national_series(data_dir: str) -> Series:
    _, rows = duck.run_sql(data_dir, all_statements()["consolidated_balance"])
    return build_monthly_series((None, day, balance) for _, day, _, balance, _ in rows)[
        None
    ]


def load_balance_changes(
    data_dir: str, code_column: str
) -> list[tuple[int, date, int]]:
    """Return (code, month, sign) for each movement, in either layout, with a valid numeric code and month."""
    columns_by_table = {
        "legacy_movements": ("competencia_declarada", "saldo_mov"),
        "movements": ("competenciamov", "saldomovimentacao"),
    }
    return [
        (
            int(row[code_column]),
            date(*divmod(int(row[month_column]), 100), 1),
            1 if str(row[sign_column]) == "1" else -1,
        )
        for table, (month_column, sign_column) in columns_by_table.items()
        for row in read_table_rows(data_dir, table)
        if re.fullmatch(r"[1-9][0-9]{3}(0[1-9]|1[0-2])", str(row[month_column]))
        if re.fullmatch(r" *[+-]?[0-9]+ *", str(row[code_column]))
        and int(row[code_column]) < 2**63
    ]
