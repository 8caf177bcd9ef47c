"""The two record layouts in which movements are published.

A movement is one hire or one dismissal. The legacy layout was used until 2019 and the current one since
2020. A delivery is one monthly directory of files, identified by `partition_0` (year) and `partition_1` (month).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from jobtide.functions.text import header_to_column_name

DELIVERY_COLUMNS = ("partition_0", "partition_1")
SOURCE_PATH = "source_path"


@dataclass(frozen=True)
class Layout:
    """The source file format and bronze table schema of one record layout."""

    name: str
    encoding: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...]
    years: range
    header_aliases: Mapping[str, str] = field(default_factory=dict)
    separator: str = ";"

    @property
    def bronze_columns(self) -> list[str]:
        return [*self.columns, *DELIVERY_COLUMNS]

    @property
    def bronze_schema(self) -> str:
        return ", ".join(
            f"{name} {self.columns.get(name, 'string')}" for name in self.bronze_columns
        )

    def column_of(self, header: str) -> str:
        """Normalise a header field to its bronze column name. The column may not exist in the bronze schema."""
        name = header_to_column_name(header)
        return self.header_aliases.get(name, name)


LEGACY = Layout(
    name="legacy",
    encoding="ISO-8859-1",
    # Source columns in file order, with their bronze types.
    columns={
        "admitidos_desligados": "bigint",
        "competencia_declarada": "bigint",
        "municipio": "bigint",
        "ano_declarado": "bigint",
        "cbo_2002_ocupacao": "bigint",
        "cnae_1_0_classe": "bigint",
        "cnae_2_0_classe": "bigint",
        "cnae_2_0_subclas": "bigint",
        "faixa_empr_inicio_jan": "bigint",
        "grau_instrucao": "bigint",
        "qtd_hora_contrat": "bigint",
        "ibge_subsetor": "bigint",
        "idade": "bigint",
        "ind_aprendiz": "bigint",
        "ind_portador_defic": "bigint",
        "racacor": "bigint",
        "salario_mensal": "string",
        "saldo_mov": "bigint",
        "sexo": "bigint",
        "tempo_emprego": "string",
        "tipo_estab": "bigint",
        "tipo_defic": "bigint",
        "tipo_mov_desagregado": "bigint",
        "uf": "bigint",
        "ind_trab_parcial": "bigint",
        "ind_trab_intermitente": "bigint",
    },
    partition_by=DELIVERY_COLUMNS[:1],
    years=range(2010, 2020),
    header_aliases={"raca_cor": "racacor"},
)

CURRENT = Layout(
    name="current",
    encoding="UTF-8",
    # Source columns in file order. All are stored as strings to preserve leading zeros in codes.
    columns=dict.fromkeys(
        (
            "competenciamov",
            "regiao",
            "uf",
            "municipio",
            "secao",
            "subclasse",
            "saldomovimentacao",
            "cbo2002ocupacao",
            "categoria",
            "graudeinstrucao",
            "idade",
            "horascontratuais",
            "racacor",
            "sexo",
            "tipoempregador",
            "tipoestabelecimento",
            "tipomovimentacao",
            "tipodedeficiencia",
            "indtrabintermitente",
            "indtrabparcial",
            "salario",
            "tamestabjan",
            "indicadoraprendiz",
            "origemdainformacao",
            "competenciadec",
            "indicadordeforadoprazo",
            "unidadesalariocodigo",
            "valorsalariofixo",
        ),
        "string",
    ),
    partition_by=DELIVERY_COLUMNS,
    years=range(2020, 2024),
)

LAYOUTS = {layout.name: layout for layout in (LEGACY, CURRENT)}
