"""Tests for building and maintaining the star schema."""

import json
from collections import Counter

import pytest

from jobtide.jobs import inspection, silver
from jobtide.operators import dimensions, fact, quality, star
from jobtide.operators.dictionary import MissingDomainError
from jobtide.operators.dimensions import LOCATION
from jobtide.plans.ingestion.queries import bronze_compaction
from jobtide.plans.star import queries
from jobtide.sources.tables import Table
from tests.support import duck
from tests.support.frames import (
    assert_same_rows,
    list_active_data_files,
    dictionary,
    movements,
    read_tree,
    stop_after_steps,
    write_tree,
)

LOADED_PARTITIONS = [
    {"competenciamov": "202001", "partition_1": "01"},
    {"competenciamov": "202001", "partition_1": "02"},
    {"competenciamov": "202002", "partition_1": "02"},
    {"competenciamov": "invalid", "partition_1": "02"},
    {"competenciamov": "202003", "partition_1": "03"},
]
REISSUED_PARTITIONS = [
    {"competenciamov": "202004", "partition_1": "02"},
    {"competenciamov": "202004", "partition_1": "04"},
]


def test_monthly_balance_is_sorted_by_month_with_nulls_last(spark, awkward_data):
    *dates, last_date = (
        row.data_movimentacao
        for row in queries.monthly_balance(spark, awkward_data).collect()
    )
    assert dates == sorted(dates) and last_date is None


def test_unknown_columns_pass_through_to_fact_table(spark):
    assert (
        fact.build_fact(
            movements(spark, {}).selectExpr("*", "7 AS added"), dictionary(spark)
        )
        .first()
        .added
        == 7
    )


def test_missing_domain_fails_before_writing(spark, tmp_path):
    movements(spark, {}).write.parquet(str(tmp_path / "bronze"))
    mapping_json = json.dumps(
        {domain: {"1": "one"} for domain in fact.CODED_COLUMNS if domain != "subclasse"}
    )
    mapping_path = write_tree(
        tmp_path / "mapping", {"codes.json": mapping_json.encode("utf-8-sig")}
    )
    with pytest.raises(MissingDomainError, match="for: subclasse$"):
        silver.build_star_schema(
            spark, str(tmp_path / "bronze"), mapping_path, str(tmp_path / "silver")
        )
    assert not (tmp_path / "silver").exists()


def test_rebuild_overwrites_all_tables_and_updates_catalog(spark, tmp_path, database):
    dictionary_df = dictionary(spark)
    alternate_codes = {
        "municipio": "2",
        "uf": "2",
        "cbo2002ocupacao": "2",
        "secao": "2",
    }
    silver.write_star(
        movements(spark, *LOADED_PARTITIONS, alternate_codes),
        dictionary_df,
        str(tmp_path),
    ).register(database)
    silver.write_star(movements(spark, {"uf": "3"}), dictionary_df, str(tmp_path))
    expected = [
        ("fact", "ano,mes", 1, 1),
        ("dim_location", "regiao,uf", 1, 1),
        ("dim_occupation", "secao", 1, 1),
    ]
    assert_same_rows(silver.catalog_silver(spark, str(tmp_path), database), expected)
    assert spark.table(f"{database}.dim_location").first().uf == "uf/3"


def test_labels_from_active_mapping_are_preserved_in_sql(spark, tmp_path, database):
    labels = [
        "São",
        "Sao",
        "Sa\u0303o",
        "x" * 3000,
        "x" * 3000 + "y",
        "a/b 100% '${x}'",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    mappings = {"m/_new.json": dict(enumerate(labels)), "m/old.json": {0: "old"}}
    files = {
        path: json.dumps(dict.fromkeys(fact.CODED_COLUMNS, codes)).encode()
        for path, codes in mappings.items()
    }
    mapping_path = write_tree(
        tmp_path / "mapping", files | {"_SUCCESS": b"", "m/.old.json.crc": b"crc"}
    )
    rows = (
        dict.fromkeys(("municipio", "uf", "cbo2002ocupacao", "secao"), str(code))
        for code in range(len(labels))
    )
    movements(spark, *rows).write.parquet(str(tmp_path / "bronze"))

    partitions_df = silver.build_star_schema(
        spark, str(tmp_path / "bronze"), mapping_path, str(tmp_path / "silver")
    )
    assert sorted(
        row[2] for row in partitions_df.collect() if row.table_name == "dim_location"
    ) == sorted(labels)
    catalog_rows = silver.catalog_silver(
        spark, str(tmp_path / "silver"), database
    ).collect()
    assert [row.partitions for row in catalog_rows] == [1, len(labels), len(labels)]
    for table_name, column in (("dim_location", "uf"), ("dim_occupation", "secao")):
        counts_df = spark.newSession().sql(
            f"SELECT {column}, count(*) FROM {database}.{table_name} GROUP BY {column}"
        )
        assert dict(counts_df.collect()) == dict.fromkeys(labels, 1)


@pytest.mark.parametrize("steps", [1, 2, 4])
def test_apply_reissues_matches_full_rebuild_after_interruption(
    spark, tmp_path, database, steps
):
    dictionary_df = dictionary(spark)
    reissues_df = movements(spark, *REISSUED_PARTITIONS)
    fact_table = silver.write_fact(
        movements(spark, *LOADED_PARTITIONS), dictionary_df, str(tmp_path)
    )
    table_name = fact_table.register(database, "fact")
    march_files = list_active_data_files(fact_table, "2020", "3")
    with stop_after_steps(steps):
        silver.apply_reissues(fact_table, reissues_df, dictionary_df)
    counts_by_month = Counter(
        row.mes for row in spark.newSession().table(table_name).collect()
    )
    old_and_new_counts = {
        "1": (2, 1),
        "2": (1, 0),
        None: (1, 0),
        "3": (1, 1),
        "4": (0, 2),
    }
    assert all(
        counts_by_month[month] in valid_counts
        for month, valid_counts in old_and_new_counts.items()
    )
    silver.apply_reissues(Table.open(spark, str(tmp_path)), reissues_df, dictionary_df)

    assert_same_rows(
        spark.table(table_name),
        fact.build_fact(
            movements(
                spark, LOADED_PARTITIONS[0], LOADED_PARTITIONS[4], *REISSUED_PARTITIONS
            ),
            dictionary_df,
        ).select(fact_table.read().columns),
    )
    assert set(fact_table.partition_folders()) == {
        ("2020", "1"),
        ("2020", "3"),
        ("2020", "4"),
    }
    assert list_active_data_files(fact_table, "2020", "3") == march_files


@pytest.mark.parametrize("listed", [1, 100])
def test_split_by_delivery_is_consistent_for_few_and_many_deliveries(spark, listed):
    reissues_df = movements(
        spark,
        *REISSUED_PARTITIONS,
        *({"partition_0": str(year)} for year in range(1900, 1998)),
    )
    replaced_df, retained_df = quality.split_by_delivery(
        movements(spark, *LOADED_PARTITIONS), reissues_df, listed
    )
    assert_same_rows(replaced_df, movements(spark, *LOADED_PARTITIONS[1:4]))
    assert_same_rows(
        retained_df, movements(spark, LOADED_PARTITIONS[0], LOADED_PARTITIONS[4])
    )


def test_upsert_moves_municipality_to_new_partition_and_is_idempotent(spark, tmp_path):
    dictionary_df = dictionary(spark)
    location_table = silver.write_dimension(
        movements(spark, {}, {"municipio": "2", "uf": "2"}),
        LOCATION,
        dictionary_df,
        str(tmp_path),
    )
    deliveries_df = movements(
        spark,
        {"municipio": "2"},
        {"municipio": "2", "uf": "3", "partition_1": "02"},
        {"municipio": "3"},
    )
    changes_df = silver.upsert_latest_codes(
        location_table, deliveries_df, LOCATION, dictionary_df
    )
    assert sorted(changes_df.collect()) == [(2, "updated"), (3, "inserted")]
    assert set(location_table.partition_folders()) == {
        ("regiao/1", "uf/1"),
        ("regiao/1", "uf/3"),
    }

    files_before = read_tree(tmp_path)
    assert {
        row.change_kind
        for row in silver.upsert_latest_codes(
            location_table, deliveries_df, LOCATION, dictionary_df
        ).collect()
    } == {"unchanged"}
    assert read_tree(tmp_path) == files_before


def test_reconciliation_fails_on_missing_rows_and_duplicate_keys(spark):
    source_df = movements(spark, *LOADED_PARTITIONS)
    dictionary_df = dictionary(spark)
    dimension_dfs = (
        dimensions.build_dimension(source_df, dimension, dictionary_df)
        for dimension in dimensions.DIMENSIONS
    )
    valid_star = star.StarSchema(
        fact.build_fact(source_df, dictionary_df), *dimension_dfs
    )
    with pytest.raises(star.ReconciliationError, match="Row counts differ"):
        star.reconcile_row_counts(
            source_df,
            valid_star._replace(fact=valid_star.fact.filter("mes IS NOT NULL")),
        )
    with pytest.raises(
        star.ReconciliationError, match="dim_occupation repeats the key 1"
    ):
        star.reconcile_row_counts(
            source_df,
            valid_star._replace(
                occupation=valid_star.occupation.union(valid_star.occupation)
            ),
        )


def test_invalid_rows_are_quarantined_unchanged(spark, tmp_path):
    invalid_row = {"salario": "1.234,56", "saldomovimentacao": None}
    movements(spark, {}, invalid_row).write.parquet(str(tmp_path / "bronze"))
    inspection.validate_movements(
        spark, str(tmp_path / "bronze"), str(tmp_path / "quarantine")
    )
    expected = (*movements(spark, invalid_row).first(), ["bad_sign", "bad_salary"])
    assert Table.open(spark, str(tmp_path / "quarantine")).read().collect() == [
        expected
    ]


def test_validation_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="municipio, salario"):
        quality.find_invalid_movements(
            movements(spark, {}).drop("salario", "municipio")
        )


def test_report_distinguishes_missing_sheets_from_unknown_codes(spark):
    report_df = quality.find_unknown_codes(
        movements(spark, {"uf": "9"}), dictionary(spark, ["uf"]), ["uf", "sexo"]
    )
    assert_same_rows(
        report_df,
        [
            ("uf", "9", "unknown_code", 1, "2020/01"),
            ("sexo", "1", "missing_sheet", 1, "2020/01"),
        ],
    )


def test_bronze_compaction_preserves_source_rows(spark, data_dir):
    statement = """
        SELECT partition_0, partition_1, count(*), count(DISTINCT legacy_movements), count(*) FILTER (saldo_mov = 1)
        FROM legacy_movements GROUP BY ALL
    """
    rows = bronze_compaction(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in rows], duck.run_sql(data_dir, statement)[1])
    assert all(1 == row.files_after < row.files_before for row in rows)
