"""A small synthetic dataset of edge cases and deliberately malformed values."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.layouts import CURRENT, LEGACY
from jobtide.operators.fact import CODED_COLUMNS
from jobtide.plans.dataset import SCHEMAS
from tests.support.archives import build_archive
from tests.support.statistics import add_months
from tests.support.workbooks import build_workbook

CODES = [
    "1",
    "1",
    "1",
    "2",
    "2",
    "3",
    "0",
    "01",
    " 1",
    "1 ",
    "+2",
    "-1",
    "1\t",
    "1.0",
    "١",
    "",
    " ",
    "x",
    None,
]
KEYS = [*CODES, "9223372036854775807", "9223372036854775808", "4", "5", "6"]
AMOUNTS = [
    *(
        "1500,50",
        "1500,50",
        "1501",
        "1502,25",
        "40.00",
        ",5",
        "-,5",
        "7,",
        " +3,9 ",
        "-12,7",
        "0,00",
        "3000000000,5",
    ),
    *(
        "37," + "9" * 30,
        "9" * 400,
        "1.234,56",
        "1e3",
        "NaN",
        "Infinity",
        "12d",
        ",",
        "-",
        "1,5\n",
        "",
        None,
    ),
]
MONTHS = [
    "202001",
    "202002",
    "202012",
    "202103",
    "202206",
    "201912",
    "202013",
    "099912",
    " 202001",
    "202001\n",
    None,
]
LABELS = {
    "1": "Um/One: 100% = 'ß'",
    "2": "long " * 900,
    "3": "01",
    "0": "",
    "01": "Um/One: 100% = 'ß'",
    "x": " ",
}

WORKBOOK = {
    "uf": {
        1: ("Código", "Nome"),
        2: (35, "São Paulo"),
        3: (35.0, ["Sa", "\N{COMBINING TILDE}o ", "Æ"], "note"),
        7: ("01", 5),
    },
    "a & b": {
        2: (None, "no code"),
        3: (" 1", "  "),
        4: (None, None, "only a note"),
        5: (2.5, None),
        6: ("", ""),
    },
    "header only": {1: ("Código", "Nome")},
}


def write_dataset(spark, folder: Path) -> str:
    rng = random.Random(7)
    write_tables(
        folder,
        movements=_make_movements(rng, ["01", "02", "03"], 700, MONTHS),
        movement_reissues=_make_movements(
            random.Random(7), ["02", "02", "04"], 150, MONTHS[:3] + ["202307"]
        ),
        legacy_movements=[_make_legacy_movement(rng) for _ in range(300)],
        csv_files=_make_file_rows(_make_csv_files()),
        landing_files=_make_file_rows(_make_landing_files(spark)),
        segment_months=_make_segment_months(rng),
        history_lines=[
            {"line_no": line_no, "line_text": line}
            for line_no, line in enumerate(_make_history_lines(rng), 1)
        ],
        code_sheets=_make_code_sheets(),
        code_workbooks=_make_file_rows(
            {
                "b/2021 (1).xlsx": build_workbook(WORKBOOK),
                "cut.xlsx": build_workbook(WORKBOOK)[:200],
            }
        ),
        code_documents=_make_code_documents(),
    )
    return str(folder)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table of the dataset as Parquet. Tables not given in `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def _make_movements(rng, partition_months, num_rows, months) -> list[dict]:
    choices = dict.fromkeys(CURRENT.columns, CODES) | {
        **dict.fromkeys(("municipio", "cbo2002ocupacao"), KEYS),
        **dict.fromkeys(("salario", "valorsalariofixo", "horascontratuais"), AMOUNTS),
        **dict.fromkeys(("competenciamov", "competenciadec"), months),
        "idade": ["0", "19", "20", "119", "120", "-5", " 33", "x", None],
        "saldomovimentacao": ["1", "1", "1", "1", "-1", "-1", "+1", "01", "0", None],
        "partition_0": ["2020"],
        "partition_1": partition_months,
    }
    rows = [
        {
            column: values[int(rng.random() * len(values))]
            for column, values in choices.items()
        }
        for _ in range(num_rows)
    ]
    null_row = dict.fromkeys(choices) | {"partition_0": "2020", "partition_1": "02"}
    new_key_row = rows[0] | {"municipio": str(num_rows), "uf": "1", "regiao": "2"}
    return rows + rows[:20] + [null_row] * (num_rows // 100) + [new_key_row]


def _make_legacy_movement(rng) -> dict:
    month = add_months(date(2016, 1, 1), rng.randrange(48))
    return {
        column: rng.choice([1, 1, 1, 2, 0, -1, None]) for column in LEGACY.columns
    } | {
        "competencia_declarada": rng.choice(
            [month.year * 100 + month.month] * 9 + [0, 201513, 2**40, -201501, None]
        ),
        "salario_mensal": rng.choice(AMOUNTS),
        "tempo_emprego": rng.choice(AMOUNTS),
        "partition_0": str(month.year),
        "partition_1": f"{month.month:02}",
    }


def _make_file_rows(contents: dict[str, bytes]) -> list[dict]:
    start = datetime(2020, 1, 1, tzinfo=UTC)
    return [
        {
            "file_path": path,
            "file_bytes": content,
            "size_bytes": len(content),
            "modified_at": start + timedelta(i),
        }
        for i, (path, content) in enumerate(contents.items())
    ]


def _make_csv_files() -> dict[str, bytes]:
    header = "Competência Declarada;Saldo Mov;Raça Cor;CNAE 2.0 Classe;Salário Mensal"
    lines = f'{header}\r\n201501; 01 ;2;7;"1,5\r\n\r\n   \r\n{header}\r\n201502;-1\r\n1;1;1;1;ç\x85\rx;1;1\r\n;;;;'
    legacy = lines.encode("latin-1")
    current = (
        "\N{BYTE ORDER MARK}COMPETÊNCIAMOV;x;saldomovimentação;uf;UF\n"
        + "202001;a;1; 07;8\n" * 2
        + "#\n"
    )
    return {
        "legacy/2015/01/a.txt": legacy,
        "legacy/2015/01/_copy [1] 100%.txt": legacy,
        "legacy/2015/02/reordered": "SALDO MOV;MUNICÍPIO;Zona\n1;5;\n+1;99999999999999999999;\n".encode(
            "latin-1"
        ),
        "legacy/2015/03/header only.txt": b"Idade;Unused",
        "legacy/2015/03/empty.txt": b"",
        "legacy/2015/03/nested/too deep.txt": legacy + b"\n",
        "current/2020/01/março.txt": current.encode(),
        "current/2020/02/empty.txt": b"",
        "notes/readme.txt": b"not a delivery",
    }


def _make_landing_files(spark) -> dict[str, bytes]:
    csv_files = _make_csv_files()
    multi_year_csv = "Competência Declarada;Saldo Mov\n" + "".join(
        f"201{i % 5 + 5}{i % 11 + 1:02};{i % 3}\n" for i in range(400)
    )
    legacy = build_archive(
        spark,
        {
            "a.txt": csv_files["legacy/2015/01/a.txt"],
            "dir": None,
            "dir/_é.txt": multi_year_csv.encode("latin-1"),
        },
        "LZMA",
    )
    current = build_archive(
        spark,
        {
            "a.txt": csv_files["current/2020/01/março.txt"],
            "empty.txt": b"",
            "note.md": b"x\n1\n",
        },
        "COPY",
    )
    return {
        "legacy/2015/REG_012015.7Z": legacy,
        "legacy/2015/.hidden [1].7z": legacy,
        "legacy/2015/REG_012015.7z.log": b"log",
        "legacy/2009/REG_012009.7z": legacy,
        "legacy/02015/REG.7z": legacy,
        "legacy/2015/deeper/REG.7z": legacy,
        "current/2020/202001/MOV.7z": current,
        "current/2020/other/_MOV copy.7z": current,
        "current/2020/202001/mov.7z": current,
        "current/2020/202002/MOV cut.7z": current[:-9],
        "current/2020/202002/MOV flipped.7z": current[:40] + b"?" + current[41:],
        "current/2020/202002/MOV nothing.7z": b"",
        "current/2020/202002/MOV no members.7z": build_archive(spark, {"dir": None}),
        "current/2020/MOV/REG.7z": current,
        "MOV.7z": current,
    }


def _make_segment_months(rng) -> list[dict]:
    def generate_noisy_series(size):
        return [int(40 * (i % 12 > 8) + i / 2 + rng.gauss(0, 15)) for i in range(size)]

    def with_dates(values, day=1):
        return [
            (add_months(date(2010, 1, day), i), value) for i, value in enumerate(values)
        ]

    random_walk = [0]
    for _ in range(99):
        random_walk.append(random_walk[-1] + rng.randrange(-50, 51))
    segments = [
        with_dates(generate_noisy_series(162)),
        with_dates(generate_noisy_series(135), day=15)
        + [(None, 3), (date(2030, 1, 31), None)],
        with_dates([value + 10**12 for value in generate_noisy_series(70)]),
        with_dates([sum(random_walk[:i]) for i in range(100)]),
        *(
            with_dates(generate_noisy_series(size))
            for size in (52, 40, 39, 24, 15, 14, 2, 1)
        ),
        with_dates([7] * 80),
        with_dates([3 * i + i % 12 for i in range(80)]),
        with_dates([0] * 45 + [900] + [0] * 30),
        with_dates(generate_noisy_series(60))[:30]
        + with_dates(generate_noisy_series(60))[31:],
        with_dates(generate_noisy_series(60))[1:]
        + [(date(2010, 2, 1), 5), (date(2010, 2, 1), 5), (date(2010, 2, 20), None)],
        [(None, None)],
    ]
    rows = [
        {"segment_id": segment_id, "data_movimentacao": day, "saldo": value}
        for segment_id, points in enumerate(segments)
        for day, value in points
    ]
    return rng.sample(rows, len(rows))


def _make_history_lines(rng) -> list[str | None]:
    monthly_lines = [
        f"{i},{add_months(date(2009, 1, 1), i)},0,0,{rng.randrange(-90, 90)}"
        for i in range(132)
        if i != 50
    ]
    malformed_lines = [
        "1,2019-12-01 00:00:00,x,,+5,extra",
        "2,2019-02-30,1,1,0",
        "3,2019-03-01,1,1,1.0",
        '4,"2019-03-01',
        "",
        None,
    ]
    return [
        ",data_movimentacao,admissoes,desligamentos,saldo",
        *monthly_lines,
        *malformed_lines,
        "5,2019-03-17,1,1, 7 ",
    ]


def _make_code_sheets() -> list[dict]:
    rows = [
        ("1", "replaced"),
        ("x", "replaced by a blank"),
        (None, "no code"),
        *LABELS.items(),
        ("", "Ação – “º”"),
    ]
    return [
        {"sheet_name": sheet, "row_no": row_no, "code_text": code, "label_text": label}
        for sheet in (*CODED_COLUMNS, "unused")
        for row_no, (code, label) in enumerate(rows)
    ]


def _make_code_documents() -> list[dict]:
    current_mappings = dict.fromkeys(CODED_COLUMNS, LABELS | {"-1": None})
    previous_mappings = {
        "uf": {"1": 'a "quoted\\" label', "0": None, "-1": None, "3": "01", "9": ""},
        "empty": {},
        "gone": {"1": "x"},
    }
    json_by_path = {
        "m/a.json": json.dumps(current_mappings, indent=4),
        "m/b.json": json.dumps(previous_mappings),
        "m/c.json": '{"uf": {"1": "cut',
    }
    return [
        {"file_path": path, "json_text": text} for path, text in json_by_path.items()
    ]
