"""The movement fact table: one cleaned, labelled row per bronze row in the current layout."""

from pyspark.sql import DataFrame

from jobtide.layouts import SOURCE_PATH
from jobtide.operators.columns import cast_columns
from jobtide.operators.dictionary import Dictionary
from jobtide.operators.dimensions import DIMENSIONS
from jobtide.operators.movements import (
    with_movement_flags,
    with_month_columns,
    cast_numeric_columns,
)

PARTITION_BY = ("ano", "mes")

# Coded attributes that are decoded to labels, in source file order, mapped to their fact table column names.
ATTRIBUTES = {
    "categoria": "categoria",
    "graudeinstrucao": "graudeinstrucao",
    "racacor": "racacor",
    "sexo": "sexo",
    "tipoempregador": "tipo_empregador",
    "tipoestabelecimento": "tipo_estabelecimento",
    "tipomovimentacao": "tipo_movimentacao",
    "tipodedeficiencia": "tipo_de_deficiencia",
    "indtrabintermitente": "ind_trab_intermitente",
    "indtrabparcial": "ind_trab_parcial",
    "indicadoraprendiz": "ind_aprendiz",
    "origemdainformacao": "origem_da_informacao",
    "indicadordeforadoprazo": "ind_de_fora_doprazo",
    "unidadesalariocodigo": "unidade_salario",
}
FOREIGN_KEYS = {dimension.code: dimension.key for dimension in DIMENSIONS}
CODED_COLUMNS = (
    *ATTRIBUTES,
    *(code for dimension in DIMENSIONS for code in dimension.labels),
)

# Bronze columns dropped from the fact table: those replaced by derived columns, those no report uses, and
# dimension attributes.
EXCLUDED_COLUMNS = (
    *("competenciamov", "saldomovimentacao"),
    *("tamestabjan", "competenciadec", "valorsalariofixo", SOURCE_PATH),
    *(code for dimension in DIMENSIONS for code in dimension.attributes),
)


def build_coded_fact(movements: DataFrame) -> DataFrame:
    """Build the undecoded fact table with numeric columns, flags, month columns and foreign keys.

    No rows are dropped, and unknown columns pass through. The delivery columns are retained so that a
    reissued delivery can later replace exactly its own rows.
    """
    typed = cast_columns(
        with_month_columns(with_movement_flags(cast_numeric_columns(movements))),
        dict.fromkeys(FOREIGN_KEYS, "bigint"),
    )
    return typed.drop(*EXCLUDED_COLUMNS).withColumnsRenamed(FOREIGN_KEYS)


def build_fact(movements: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Build the fact table with its 14 attributes decoded to labels, in a single projection with no shuffle."""
    labelled = dictionary.decode(
        build_coded_fact(movements), {column: column for column in ATTRIBUTES}
    )
    return labelled.withColumnsRenamed(ATTRIBUTES)
