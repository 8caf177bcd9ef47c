"""Test reports and data quality checks on small synthetic datasets against hand-computed rows and schemas."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import StructType

from jobtide.operators.fact import CODED_COLUMNS
from jobtide.plans import all_queries
from tests.support.awkward import write_tables
from tests.support.frames import DEFAULT_MOVEMENT, assert_same_rows
from tests.support.statistics import add_months

JANUARY = date(2020, 1, 1)
NEXT_JANUARY = date(2021, 1, 1)
TOTALS_SCHEMA = "admissoes bigint, desligamentos bigint, saldo bigint"
POSITIONS_SCHEMA = "segment_id bigint, pos int, data_movimentacao date, saldo bigint"

# In every code list, codes 2 and 3 share a label, code 9 has a blank label, and a later row overrides code 1's label.
LABELS = [("1", "outdated"), ("2", "other"), ("3", "other"), ("9", " "), ("1", "one")]


def movement(**changes) -> dict:
    """Build a movement record, defaulting to a January 2020 hire with a salary of 100 and all codes set to 1."""
    return DEFAULT_MOVEMENT | {"salario": "100"} | changes


# After dimension deduplication, municipality 1 has state 2 and region 2 because '01' sorts before '1'.
# Municipality 2 has state 3 and region 2, and occupation 2 has section 3, because nulls sort last.
ALTERNATE_CODES = {"municipio": "2", "uf": "3", "regiao": "2", "cbo2002ocupacao": "2"}
ZERO_PADDED_MOVEMENT = movement(
    municipio="01",
    uf="2",
    regiao="2",
    secao="2",
    sexo="2",
    salario="400,5",
    indtrabparcial="0",
)
LATE_REPORTED_MOVEMENT = movement(
    **ALTERNATE_CODES,
    saldomovimentacao="-1",
    secao=None,
    sexo="3",
    salario="50",
    competenciadec="202003",
)
MOVEMENTS = [
    movement(),
    movement(),
    ZERO_PADDED_MOVEMENT | {"horascontratuais": "20,9"},
    LATE_REPORTED_MOVEMENT | {"tipomovimentacao": "2"},
    movement(
        **ALTERNATE_CODES,
        saldomovimentacao=None,
        secao="3",
        sexo="3",
        salario="1.234,56",
        tipomovimentacao="3",
    )
    | {"uf": None, "regiao": "1", "indicadordeforadoprazo": "0"},
    movement(
        saldomovimentacao="+1",
        municipio="x",
        cbo2002ocupacao=None,
        salario="0",
        tipomovimentacao="9",
    ),
    movement(
        **ALTERNATE_CODES,
        competenciamov="202101",
        competenciadec="202012",
        partition_0="2021",
        salario=None,
    )
    | {"cbo2002ocupacao": "10", "indtrabintermitente": " 1"},
    movement(competenciamov="202013"),
]
LEGACY_MOVEMENTS = [
    {
        "competencia_declarada": 202001,
        "saldo_mov": 1,
        "municipio": 1,
        "cbo_2002_ocupacao": 7,
    }
    | {"ind_trab_parcial": 0, "ind_aprendiz": -1, "qtd_hora_contrat": 30},
    {
        "competencia_declarada": 201501,
        "saldo_mov": 1,
        "municipio": -1,
        "cbo_2002_ocupacao": 7,
    },
    {
        "competencia_declarada": 201502,
        "saldo_mov": 0,
        "municipio": 1,
        "cbo_2002_ocupacao": 7,
    },
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the default or overridden input tables and asserts its schema and rows."""

    def assert_query_result(
        query_name: str,
        schema: str,
        expected: list[tuple],
        predicate: str = "true",
        **overrides,
    ) -> None:
        sheets = [
            {
                "sheet_name": sheet,
                "row_no": row_no,
                "code_text": code,
                "label_text": label,
            }
            for sheet in CODED_COLUMNS
            for row_no, (code, label) in enumerate(LABELS)
        ]
        documents = [
            {
                "file_path": "a",
                "json_text": json.dumps(dict.fromkeys(CODED_COLUMNS, dict(LABELS))),
            }
        ]
        tables = {
            "movements": MOVEMENTS,
            "legacy_movements": LEGACY_MOVEMENTS,
            "code_documents": documents,
        } | overrides
        result_df = all_queries()[query_name](
            spark, write_tables(tmp_path, code_sheets=sheets, **tables)
        )
        assert (
            result_df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
        )
        assert_same_rows(result_df.filter(predicate), expected)

    return assert_query_result


def published(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("segment_id", "data_movimentacao", "saldo"), row)) for row in rows
    ]


def test_balance_by_state(check):
    expected = [
        (JANUARY, "other", "other", 3, 2, 1),
        (JANUARY, None, None, 0, 1, -1),
        (NEXT_JANUARY, "other", "other", 1, 0, 1),
        (None, "other", "other", 1, 0, 1),
    ]
    check(
        "balance_by_state",
        f"data_movimentacao date, regiao string, uf string, {TOTALS_SCHEMA}",
        expected,
    )


def test_balance_geography_rollup(check):
    expected = [
        (2020, "nation", None, None, None, 3, 3, 0),
        (2020, "region", "2", None, None, 3, 2, 1),
        (2020, "state", "2", "2", None, 3, 0, 3),
        (2020, "state", "2", "3", None, 0, 2, -2),
        (2020, "municipality", "2", "2", 1, 3, 0, 3),
        (2020, "municipality", "2", "3", 2, 0, 2, -2),
        *(
            (2020, level, None, None, None, 0, 1, -1)
            for level in ("region", "state", "municipality")
        ),
    ]
    for year, geo_keys in ((2021, ("2", "3", 2)), (None, ("2", "2", 1))):
        for depth, level in enumerate(("nation", "region", "state", "municipality")):
            expected.append(
                (year, level, *geo_keys[:depth], *[None] * (3 - depth), 1, 0, 1)
            )
    schema = f"ano int, geo_level string, regiao string, uf string, localizacao_id bigint, {TOTALS_SCHEMA}"
    check("balance_geography_rollup", schema, expected)


def test_balance_by_industry(check):
    expected = [
        ("movement", 2020, "one", 2, 1, 1),
        ("movement", 2020, "other", 1, 1, 0),
        ("dimension", 2020, "one", 3, 0, 3),
        ("dimension", 2020, "other", 0, 2, -2),
    ]
    for basis in ("movement", "dimension"):
        expected += [
            (basis, 2020, None, 0, 1, -1),
            (basis, 2021, "one", 1, 0, 1),
            (basis, None, "one", 1, 0, 1),
        ]
    check(
        "balance_by_industry",
        f"basis string, ano int, secao string, {TOTALS_SCHEMA}",
        expected,
    )


def test_top_occupations_by_state(check):
    rows = [
        movement(cbo2002ocupacao=code)
        for code in [*map(str, range(1, 13)), "9", "even", " ", None]
    ]
    rows += [
        movement(cbo2002ocupacao=code, saldomovimentacao=None)
        for code in ("even", "b", "a", "b")
    ]
    gains = [
        ("9", None, 2),
        ("1", "one", 1),
        ("10", None, 1),
        ("11", None, 1),
        ("12", None, 1),
        ("2", "other", 1),
    ]
    gains += [("3", "other", 1), ("4", None, 1), ("5", None, 1), ("6", None, 1)]
    expected = [(2020, "1", "gain", rank, *gain) for rank, gain in enumerate(gains, 1)]
    expected += [
        (2020, "1", "loss", 1, "b", None, -2),
        (2020, "1", "loss", 2, "a", None, -1),
    ]
    schema = "ano int, uf string, direction string, place int, cbo2002ocupacao string, ocupacao string, saldo bigint"
    check(
        "top_occupations_by_state",
        schema,
        expected,
        movements=[*rows, movement(uf=""), MOVEMENTS[-1]],
    )


def test_worker_profile_cube(check):
    rows = [
        movement(sexo="2", racacor="9", idade="29"),
        movement(sexo="3", racacor=None, idade="120"),
    ]
    expected = []
    for grouping_id in range(16):
        labels = (
            None if grouping_id & 8 else "other",
            None,
            None if grouping_id & 2 else "one",
        )
        counts_by_age = (
            [(None, 2, 0, 2)] if grouping_id & 1 else [(20, 1, 0, 1), (None, 1, 0, 1)]
        )
        expected += [(2020, grouping_id, *labels, *counts) for counts in counts_by_age]
    schema = f"ano int, rolled_up int, sexo string, racacor string, graudeinstrucao string, age_decade int, {TOTALS_SCHEMA}"
    check("worker_profile_cube", schema, expected, movements=rows)


def test_dismissal_reasons(check):
    schema = "data_movimentacao date, tipo_movimentacao string, desligamentos bigint, month_share double"
    check(
        "dismissal_reasons",
        schema,
        [(JANUARY, "other", 2, 2 / 3), (JANUARY, None, 1, 1 / 3)],
    )


def test_contract_form_shares(check):
    expected = [
        (date(2015, 1, 1), 1, None, None, None, None),
        (JANUARY, 4, 1.0, 0.5, 1.0, 34.5),
        (NEXT_JANUARY, 1, None, 1.0, 1.0, 44.0),
    ]
    share_fields = "on_call_share double, reduced_share double, apprentice_share double"
    check(
        "contract_form_shares",
        f"data_movimentacao date, admissoes bigint, {share_fields}, mean_hours double",
        expected,
    )


def test_municipality_running_balance(check):
    expected = [(1, NEXT_JANUARY, 0, 0, 0, -3), (2, NEXT_JANUARY, 1, 1, 1, 3)]
    for location_id, balance in ((1, 3), (2, -2)):
        expected += [
            (location_id, JANUARY, balance, balance, None, None),
            (location_id, date(2020, 12, 1), 0, balance, balance, None),
        ]
        expected += [
            (location_id, date(2020, month, 1), 0, balance, None, None)
            for month in range(2, 12)
        ]
    balance_fields = (
        "saldo bigint, saldo_ytd bigint, saldo_12m bigint, seasonal_diff bigint"
    )
    check(
        "municipality_running_balance",
        f"localizacao_id bigint, data_movimentacao date, {balance_fields}",
        expected,
    )


def test_late_report_revisions(check):
    expected = [
        (JANUARY, JANUARY, 0, 5, 4, 1, 1, -1),
        (JANUARY, date(2020, 3, 1), 2, 1, 1, -1, 0, 0),
        (NEXT_JANUARY, date(2020, 12, 1), -1, 1, 1, 1, 1, 0),
    ]
    metric_fields = "row_count bigint, flagged_late bigint, saldo bigint, saldo_known bigint, saldo_to_come bigint"
    check(
        "late_report_revisions",
        f"data_movimentacao date, declared_month date, delay_months int, {metric_fields}",
        expected,
    )


def test_hiring_salary_by_occupation(check):
    extra_rows = [
        movement(sexo="3", cbo2002ocupacao="001", salario=salary)
        for salary in ("1,5", "2", "4", "-5")
    ]
    expected = [
        (2020, 1, "one", 2, 2, 100.0, 100.0),
        (2020, 1, "other", 5, 4, 102.0, 3.0),
        (2021, 10, "one", 1, 0, None, None),
        (None, 1, "one", 1, 1, 100.0, 100.0),
    ]
    metric_fields = (
        "admissoes bigint, paid_hires bigint, mean_salary double, median_salary double"
    )
    schema = f"ano int, ocupacao_id bigint, sexo string, {metric_fields}"
    check(
        "hiring_salary_by_occupation",
        schema,
        expected,
        movements=MOVEMENTS + extra_rows,
    )


def test_entry_exit_salary_ratio(check):
    expected = [
        (JANUARY, "1", 2, 1, 100.0, 80.0, 1.25),
        (JANUARY, "2", 1, 0, 400.5, None, None),
        (JANUARY, None, 0, 1, None, 50.0, None),
        (None, "1", 1, 0, 100.0, None, None),
    ]
    salary_fields = "entry_salary double, exit_salary double, salary_ratio double"
    schema = f"data_movimentacao date, secao string, paid_hires bigint, paid_dismissals bigint, {salary_fields}"
    rows = [*MOVEMENTS, movement(saldomovimentacao="0", salario="80")]
    check("entry_exit_salary_ratio", schema, expected, movements=rows)


def test_distinct_occupations(check):
    schema = "localizacao_id bigint, ano int, admissoes bigint, occupations bigint"
    check("approx_distinct_occupations", schema, [(1, 2020, 4, 2), (2, 2021, 1, 1)])


def test_frequent_job_markets(check):
    schema = "localizacao_id bigint, ocupacao_id bigint, estimated_rows bigint, total_rows bigint"
    expected = [(1, 1, 1997, 2000), (2, 2, 2, 2000)]
    check(
        "approx_frequent_job_markets",
        schema,
        expected,
        movements=MOVEMENTS + [movement()] * 1993,
    )


def test_star_query(check):
    expected = [
        (2020, "other", "one", "one", 2, 0, 2, 100.0),
        (2020, "other", "one", "other", 1, 0, 1, 400.5),
        (2020, "other", "other", "other", 0, 2, -2, 50.0),
        (2020, None, None, "one", 0, 1, -1, 0.0),
        (2021, "other", "one", "one", 1, 0, 1, None),
        (None, "other", "one", "one", 1, 0, 1, 100.0),
    ]
    check(
        "star_query",
        f"ano int, regiao string, secao string, sexo string, {TOTALS_SCHEMA}, mean_salary double",
        expected,
    )


def test_dimension_conflicts(check):
    expected = [
        ("location", 1, 2, 4, "2", "2", 3),
        ("location", 2, 2, 3, "3", "2", 1),
        ("occupation", 1, 2, 4, "1", "1", 1),
        ("occupation", 2, 2, 2, "3", "1", 1),
    ]
    resolution_fields = "kept_first string, kept_second string, misfiled_rows bigint"
    schema = f"dimension_name string, dimension_id bigint, variants bigint, row_count bigint, {resolution_fields}"
    check("dimension_conflicts", schema, expected)


def test_reissue_changes(check):
    reissues = [
        *[movement()] * 3,
        ZERO_PADDED_MOVEMENT,
        *[MOVEMENTS[3]] * 2,
        movement(partition_0="2023", partition_1="07"),
    ]
    expected = [("2020", "01", JANUARY, 3, 3, 3, 2), ("2020", "01", None, 0, 0, 1, -1)]
    expected += [("2023", "07", JANUARY, 0, 1, 0, 1)]
    count_fields = "kept bigint, added bigint, removed bigint, saldo_change bigint"
    schema = f"partition_0 string, partition_1 string, data_movimentacao date, {count_fields}"
    check("reissue_changes", schema, expected, movement_reissues=reissues)


def test_column_profile(check):
    rows = [
        movement(uf=value, sexo=None)
        for value in ("7", "7", " 07 ", "", " ", None, "a", "A", "ações")
    ]
    expected = [("2020", "uf", 9, 1, 2, 3, 5, 7), ("2020", "sexo", 9, 9, 0, 0, None, 0)]
    count_fields = (
        "row_count bigint, null_count bigint, blank_count bigint, whole_count bigint"
    )
    schema = f"partition_0 string, column_name string, {count_fields}, max_length int, distinct_values bigint"
    check(
        "approx_column_profile",
        schema,
        expected,
        "column_name IN ('uf', 'sexo')",
        movements=rows,
    )


def test_series_health(check):
    rows = published(
        *(
            (1, date(2020, month, day), value)
            for month, day, value in ((1, 1, 5), (1, 9, 6), (4, 1, 7), (4, 1, 7))
        ),
        *((1, None, 1), (1, date(2020, 9, 1), None), (2, JANUARY, 0), (3, None, None)),
    )
    expected = [
        (1, 6, 2, JANUARY, date(2020, 4, 1), 2, 2, 2, 1, False),
        (2, 1, 0, JANUARY, JANUARY, 1, 0, 0, 0, True),
        (3, 1, 1, None, None, 0, 0, 0, 0, False),
    ]
    month_count_fields = ", ".join(
        f"months_{status} bigint"
        for status in ("present", "missing", "repeated", "conflicting")
    )
    date_range_fields = "first_month date, last_month date"
    schema = f"segment_id bigint, row_count bigint, unusable_rows bigint, {date_range_fields}, {month_count_fields}, is_regular boolean"
    check("series_health", schema, expected, segment_months=rows)


def test_series_repair(check):
    months = [date(2020, month, 1) for month in range(1, 5)]
    rows = [(1, date(2020, 1, day), value) for day, value in ((1, 2), (1, 2), (9, 4))]
    rows += [(1, months[1], None), (1, months[3], 9), (1, None, 100), (2, None, 1)]
    repaired_rows = [
        (3.0, "merged"),
        (5.0, "interpolated"),
        (7.0, "interpolated"),
        (9.0, "published"),
    ]
    schema = "segment_id bigint, data_movimentacao date, saldo double, origin string"
    expected = [(1, month, *row) for month, row in zip(months, repaired_rows)]
    check("series_repair", schema, expected, segment_months=published(*rows))


def test_seasonal_decomposition_recovers_linear_trend_and_annual_seasonality(check):
    seasonal = [11, *[-1] * 11] * 2
    rows = [(1, add_months(JANUARY, i), 2 * i + seasonal[i]) for i in range(24)]
    expected = [
        (
            *row,
            2.0 * i if 6 <= i < 18 else None,
            float(seasonal[i]),
            0.0 if 6 <= i < 18 else None,
            2.0 * i,
        )
        for i, row in enumerate(rows)
    ]
    ineligible_rows = [(2, *row[1:]) for row in rows[1:]] + [
        (3, *row[1:]) for row in [*rows, rows[0]]
    ]
    component_fields = (
        "trend double, seasonal double, remainder double, adjusted double"
    )
    schema = (
        f"segment_id bigint, data_movimentacao date, saldo bigint, {component_fields}"
    )
    check(
        "seasonal_decomposition",
        schema,
        expected,
        segment_months=published(*rows, *ineligible_rows, (1, None, 9)),
    )


def test_slice_by_position(check):
    rows = [
        (1, JANUARY, None),
        (1, None, 0),
        *((1, JANUARY, value) for value in range(150)),
    ]
    rows += [(2, JANUARY, 0)] * 13
    expected = [
        ("diagnostics", 1, pos, JANUARY, pos if pos < 150 else None)
        for pos in range(13, 151)
    ]
    expected += [("backtest", 1, pos, JANUARY, pos) for pos in range(130, 150)]
    check(
        "slice_by_position",
        f"slice_name string, {POSITIONS_SCHEMA}",
        expected,
        segment_months=published(*rows),
    )


def test_series_tail(check):
    rows = [(1, NEXT_JANUARY, value) for value in (None, 2, 1)] + [(1, JANUARY, 9)] * 3
    rows += [(2, JANUARY, 4), (3, None, 1)]
    expected = [(1, pos, JANUARY, 9, NEXT_JANUARY) for pos in (1, 2)] + [
        (2, 0, JANUARY, 4, JANUARY)
    ]
    expected += [
        (1, pos, NEXT_JANUARY, value, NEXT_JANUARY)
        for pos, value in ((3, 1), (4, 2), (5, None))
    ]
    check(
        "series_tail",
        f"{POSITIONS_SCHEMA}, last_date date",
        expected,
        segment_months=published(*rows),
    )


def test_extend_calendar(check):
    rows = published(
        (1, date(2020, 1, 31), None), (1, date(2019, 5, 1), 3), (2, None, 1)
    )
    expected = [
        (1, 0, date(2019, 5, 1), 3, False),
        (1, 1, date(2020, 1, 31), None, False),
    ]
    future_dates = {2: date(2020, 2, 29), 3: date(2020, 3, 31), 36: date(2022, 12, 31)}
    expected += [
        (1, pos, future_date, None, True) for pos, future_date in future_dates.items()
    ]
    check(
        "extend_calendar",
        f"{POSITIONS_SCHEMA}, is_future boolean",
        expected,
        "pos < 4 OR pos > 35",
        segment_months=rows,
    )


def test_csv_header_drift(check):
    files = {
        "legacy/2015/01/a": "UF;Raça;uf\r\n1;2;3".encode("latin-1"),
        "legacy/2016/02/b": b"RACA",
        "legacy/2017/03/empty": b"",
        "current/2020/01/c": "Raça\n".encode("utf-8-sig"),
    }
    expected = [
        ("legacy", "uf", 1, 1, "2015/01", "2015/01", 1, 3),
        ("legacy", "raca", 2, 0, "2015/01", "2016/02", 1, 2),
        ("current", "raca", 1, 0, "2020/01", "2020/01", 1, 1),
    ]
    range_fields = "first_delivery string, last_delivery string, min_position int, max_position int"
    schema = f"layout string, header_name string, files_with bigint, files_without bigint, {range_fields}"
    rows = [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]
    check("csv_header_drift", schema, expected, csv_files=rows)


def test_delivery_calendar(check):
    files = {
        "current/2020/02/a": (
            b"h\r\n1\r\n\r\n \n1",
            datetime(2020, 2, 28, 23, 59, tzinfo=UTC),
        ),
        "current/2020/02/_b": (b"", datetime(2020, 3, 10, 0, 1, tzinfo=UTC)),
        "current/2020/04/c": (b"header only\n", datetime(2020, 5, 1, tzinfo=UTC)),
        "current/2020/13/d": (b"h\n1", datetime(2021, 1, 1, tzinfo=UTC)),
        "current/2019/11/e": (b"\n1", datetime(2019, 12, 1, tzinfo=UTC)),
        "legacy/2020/03/f": (b"", datetime(2020, 3, 31, tzinfo=UTC)),
    }
    expected = [
        ("current", date(2019, 11, 1), "unexpected", 1, 1, 1, 1),
        ("current", date(2020, 2, 1), "ok", 2, 3, -1, 10),
        ("current", date(2020, 4, 1), "empty", 1, 0, 1, 1),
        ("legacy", date(2020, 3, 1), "unexpected", 1, 0, 0, 0),
        *(
            ("current", date(2020, month, 1), "missing", 0, 0, None, None)
            for month in (1, 3)
        ),
        *(
            ("legacy", add_months(date(2010, 1, 1), i), "missing", 0, 0, None, None)
            for i in range(120)
        ),
    ]
    metric_fields = (
        "files bigint, records bigint, first_delay_days int, last_delay_days int"
    )
    rows = [
        {"file_path": path, "file_bytes": content, "modified_at": mtime}
        for path, (content, mtime) in files.items()
    ]
    schema = f"layout string, delivery_month date, status string, {metric_fields}"
    check("delivery_calendar", schema, expected, csv_files=rows)


def test_dictionary_edition_diff(check):
    editions = {
        "a": {"uf": {"1": "one", "2": "Two", "3": ""}},
        "b": {"uf": {"01": "one", "2": "Two", "3": None}, "sexo": {"1": "x"}},
    }
    rows = [
        {"file_path": path, "json_text": json.dumps(codes)}
        for path, codes in editions.items()
    ]
    expected = [
        ("b", "uf", "1", "added", None, "one"),
        ("b", "uf", "01", "removed", "one", None),
        ("b", "uf", "3", "relabelled", None, ""),
        ("b", "sexo", "1", "removed", "x", None),
        *(
            ("broken", "uf", code, "added", None, label)
            for code, label in editions["a"]["uf"].items()
        ),
    ]
    column_names = (
        "file_path",
        "domain_name",
        "code_text",
        "change_kind",
        "old_label",
        "new_label",
    )
    documents = [*rows, {"file_path": "broken", "json_text": "{"}]
    check(
        "dictionary_edition_diff",
        ", ".join(f"{name} string" for name in column_names),
        expected,
        code_documents=documents,
    )
