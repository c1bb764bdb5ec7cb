"""Table schemas, column maps and code lists of the student-flow lake.

Only this module and ``edulake.plans`` know about education data; the operators are generic.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Student-flow workbook: the 31 sheet columns and their bronze types, in sheet order.
# ---------------------------------------------------------------------------

SHEET_COLUMNS: list[tuple[str, str]] = [
    ("CO_IES", "bigint"),
    ("NO_IES", "string"),
    ("TP_CATEGORIA_ADMINISTRATIVA", "int"),
    ("TP_ORGANIZACAO_ACADEMICA", "int"),
    ("CO_CURSO", "bigint"),
    ("NO_CURSO", "string"),
    ("CO_REGIAO", "int"),
    ("CO_UF", "int"),
    ("CO_MUNICIPIO", "bigint"),
    ("TP_GRAU_ACADEMICO", "int"),
    ("TP_MODALIDADE_ENSINO", "int"),
    ("CO_CINE_ROTULO", "string"),
    ("NO_CINE_ROTULO", "string"),
    ("CO_CINE_AREA_GERAL", "int"),
    ("NO_CINE_AREA_GERAL", "string"),
    ("NU_ANO_INGRESSO", "int"),
    ("NU_ANO_REFERENCIA", "int"),
    ("NU_PRAZO_INTEGRALIZACAO", "int"),
    ("NU_ANO_INTEGRALIZACAO", "int"),
    ("NU_PRAZO_ACOMPANHAMENTO", "int"),
    ("NU_ANO_MAXIMO_ACOMPANHAMENTO", "int"),
    ("QT_INGRESSANTE", "bigint"),
    ("QT_PERMANENCIA", "bigint"),
    ("QT_CONCLUINTE", "bigint"),
    ("QT_DESISTENCIA", "bigint"),
    ("QT_FALECIDO", "bigint"),
    ("TAP", "double"),
    ("TCA", "double"),
    ("TDA", "double"),
    ("TCAN", "double"),
    ("TADA", "double"),
]

SHEET_NAMES: list[str] = [name for name, _ in SHEET_COLUMNS]
SHEET_TYPES: dict[str, str] = dict(SHEET_COLUMNS)
TEXT_COLUMNS: list[str] = [n for n, t in SHEET_COLUMNS if t == "string"]
NUMERIC_COLUMNS: list[str] = [n for n, t in SHEET_COLUMNS if t != "string"]

# Provenance columns carried by landed sheet rows.
PROVENANCE = ["arquivo", "linha", "publicado_em"]

# A programme cohort in one reference year: the business key of the flow fact.
FLOW_KEY = ["CO_CURSO", "NU_ANO_INGRESSO", "NU_ANO_REFERENCIA"]

COUNT_COLUMNS = ["QT_INGRESSANTE", "QT_PERMANENCIA", "QT_CONCLUINTE", "QT_DESISTENCIA", "QT_FALECIDO"]
RATE_COLUMNS = ["TAP", "TCA", "TDA", "TCAN", "TADA"]
GROUPING_COLUMNS = ["TP_CATEGORIA_ADMINISTRATIVA", "TP_MODALIDADE_ENSINO", "TP_GRAU_ACADEMICO", "CO_REGIAO"]

# The qualitative columns profiled with frequency tables.
CATEGORY_COLUMNS = [
    "TP_CATEGORIA_ADMINISTRATIVA",
    "TP_ORGANIZACAO_ACADEMICA",
    "CO_REGIAO",
    "CO_UF",
    "TP_GRAU_ACADEMICO",
    "TP_MODALIDADE_ENSINO",
    "NO_CINE_AREA_GERAL",
    "NU_ANO_INGRESSO",
    "NU_ANO_REFERENCIA",
    "NU_PRAZO_INTEGRALIZACAO",
    "NU_ANO_INTEGRALIZACAO",
    "NU_PRAZO_ACOMPANHAMENTO",
    "NU_ANO_MAXIMO_ACOMPANHAMENTO",
]


def _simple(name: str) -> T.DataType:
    return {
        "string": T.StringType(),
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "double": T.DoubleType(),
    }[name]


# ---------------------------------------------------------------------------
# Silver flow: bronze column -> silver column, in bronze order. Joined name columns
# follow their code columns. The spelling of the published names is kept as is.
# ---------------------------------------------------------------------------

SILVER_FLOW_NAMES: dict[str, str] = {
    "CO_IES": "codigo_instituicao",
    "NO_IES": "nome_instituicao",
    "TP_CATEGORIA_ADMINISTRATIVA": "categoria_administrativa",
    "TP_ORGANIZACAO_ACADEMICA": "organizacao_academica",
    "CO_CURSO": "codigo_curso_graduacao",
    "NO_CURSO": "nome_curso_graduacao",
    "CO_REGIAO": "codigo_regiao_geografica_curso",
    "CO_UF": "codigo_unidade_federativa_curso",
    "CO_MUNICIPIO": "codigo_municipio_curso",
    "TP_GRAU_ACADEMICO": "tipo_grau_academico",
    "TP_MODALIDADE_ENSINO": "tipo_modalidade_ensino",
    "CO_CINE_ROTULO": "codigo_area_curso_classificacao_cine_brasil",
    "NO_CINE_ROTULO": "nome_area_curso_classificacao_cine_brasil",
    "CO_CINE_AREA_GERAL": "codigo_grande_area_curso_classificacao_cine_brasil",
    "NO_CINE_AREA_GERAL": "nome_grande_area_curso_classificacao_cine_brasil",
    "NU_ANO_INGRESSO": "ano_ingresso",
    "NU_ANO_REFERENCIA": "ano_referencia",
    "NU_PRAZO_INTEGRALIZACAO": "prazo_integralizacao_anos",
    "NU_ANO_INTEGRALIZACAO": "ano_integralizacao_curso",
    "NU_PRAZO_ACOMPANHAMENTO": "prazo_acompanhamento_curso_anos",
    "NU_ANO_MAXIMO_ACOMPANHAMENTO": "ano_maximo_acompanhamento_curso",
    "QT_INGRESSANTE": "quantidade_ingressante_curso",
    "QT_PERMANENCIA": "quantidade_permanencia_curso_ano_referencia",
    "QT_CONCLUINTE": "quantidade_concluinte_curso_ano_referencia",
    "QT_DESISTENCIA": "quantidade_desistencia_curso_ano_referencia",
    "QT_FALECIDO": "quantidade_falecimento_curso_ano_referencia",
    "TAP": "taxa_permanencia_tap",
    "TCA": "taxa_conclusao_acumulada_tca",
    "TDA": "taxa_desistencia_acumulada_tda",
    "TCAN": "taxa_conclusso_anual_tcan",
    "TADA": "taxa_desistencia_anual_tada",
}

# Joined name columns: silver code column -> (name column, dimension column that fills it).
SILVER_JOINED_NAMES: dict[str, tuple[str, str]] = {
    "codigo_regiao_geografica_curso": ("nome_regiao_geografica_curso", "regiao_nome"),
    "codigo_unidade_federativa_curso": ("nome_unidade_federativa_curso", "estado_nome"),
    "codigo_municipio_curso": ("nome_municipio_curso", "municipio_nome"),
}

# ---------------------------------------------------------------------------
# Gold code lists: code -> label, and the fallback label for NULL and unlisted codes.
# These are the published labels of the education census, as exact text.
# ---------------------------------------------------------------------------

# Administrative category of the institution (there is no code 6).
ADMINISTRATIVE_CATEGORY_LABELS = {
    1: "Pública Federal",
    2: "Pública Estadual",
    3: "Pública Municipal",
    4: "Privada com Fins Lucrativos",
    5: "Privada sem Fins Lucrativos",
    7: "Especial",
}
# Academic organisation of the institution.
ACADEMIC_ORGANISATION_LABELS = {
    1: "Universidade",
    2: "Centro Universitário",
    3: "Faculdade",
    4: "Instituto Federal de Educação, Ciência e Tecnologia",
    5: "Centro Federal de Educação Tecnológica",
}
# Degree type of the programme.
DEGREE_TYPE_LABELS = {
    1: "Bacharelado",
    2: "Licenciatura",
    3: "Tecnológico",
}
# Teaching modality of the programme.
MODALITY_LABELS = {
    1: "Presencial",
    2: "Curso a Distância",
}

# silver code column -> (gold code column, gold label column, labels, fallback)
GOLD_DECODES: dict[str, tuple[str, str, dict[int, str], str]] = {
    "categoria_administrativa": (
        "codigo_categoria_administrativa",
        "nome_categoria_administrativa",
        ADMINISTRATIVE_CATEGORY_LABELS,
        "Outras",
    ),
    "organizacao_academica": (
        "codigo_organizacao_academica",
        "nome_organizacao_academica",
        ACADEMIC_ORGANISATION_LABELS,
        "Outras",
    ),
    "tipo_grau_academico": (
        "codigo_tipo_grau_academico",
        "nome_tipo_grau_academico",
        DEGREE_TYPE_LABELS,
        "Outros",
    ),
    "tipo_modalidade_ensino": (
        "codigo_tipo_modalidade_ensino",
        "nome_tipo_modalidade_ensino",
        MODALITY_LABELS,
        "Outros",
    ),
}

# ---------------------------------------------------------------------------
# Geography feed: declared JSON schemas and silver column maps.
# ---------------------------------------------------------------------------

# One state record of the state feed; ids arrive as numbers or text and are kept as text.
STATE_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField(
            "regiao",
            T.StructType(
                [
                    T.StructField("nome", T.StringType()),
                    T.StructField("sigla", T.StringType()),
                    T.StructField("id", T.StringType()),
                ]
            ),
        ),
        T.StructField("sigla", T.StringType()),
    ]
)

_REGION = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("sigla", T.StringType()),
        T.StructField("nome", T.StringType()),
    ]
)
_UF = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("sigla", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("regiao", _REGION),
    ]
)


def municipality_record(id_type: T.DataType = T.LongType(), sep: str = "-") -> T.StructType:
    """One municipality record. ``sep`` joins the words of the two hyphenated keys of the feed
    (``-`` as sent, ``_`` once made SQL-safe); ``id_type`` types the ids of the immediate and
    intermediate regions (bigint as sent, int in bronze)."""
    return T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("nome", T.StringType()),
            T.StructField(
                "microrregiao",
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("nome", T.StringType()),
                        T.StructField(
                            "mesorregiao",
                            T.StructType(
                                [
                                    T.StructField("id", T.LongType()),
                                    T.StructField("nome", T.StringType()),
                                    T.StructField("UF", _UF),
                                ]
                            ),
                        ),
                    ]
                ),
            ),
            T.StructField(
                f"regiao{sep}imediata",
                T.StructType(
                    [
                        T.StructField("id", id_type),
                        T.StructField("nome", T.StringType()),
                        T.StructField(
                            f"regiao{sep}intermediaria",
                            T.StructType(
                                [
                                    T.StructField("id", id_type),
                                    T.StructField("nome", T.StringType()),
                                    T.StructField("UF", _UF),
                                ]
                            ),
                        ),
                    ]
                ),
            ),
        ]
    )


MUNICIPALITY_RECORD = municipality_record(T.LongType(), "-")
BRONZE_MUNICIPALITY_RECORD = municipality_record(T.IntegerType(), "_")

# Silver state: bronze path -> (silver column, type).
SILVER_STATE_COLUMNS: list[tuple[str, str, str]] = [
    ("id", "estado_id", "int"),
    ("nome", "estado_nome", "string"),
    ("sigla", "estado_sigla", "string"),
    ("regiao.id", "regiao_id", "int"),
    ("regiao.nome", "regiao_nome", "string"),
    ("regiao.sigla", "regiao_sigla", "string"),
]

# Silver municipality: bronze path -> silver column; types come from the bronze leaves.
SILVER_MUNICIPALITY_COLUMNS: list[tuple[str, str]] = [
    ("id", "municipio_id"),
    ("nome", "municipio_nome"),
    ("microrregiao.id", "microregiao_id"),
    ("microrregiao.nome", "microregiao_nome"),
    ("microrregiao.mesorregiao.id", "microregiao_mesoregiao_id"),
    ("microrregiao.mesorregiao.nome", "microregiao_mesoregiao_nome"),
    ("microrregiao.mesorregiao.UF.id", "microregiao_mesoregiao_uf_id"),
    ("microrregiao.mesorregiao.UF.sigla", "microregiao_mesoregiao_uf_sigla"),
    ("microrregiao.mesorregiao.UF.nome", "microregiao_mesoregiao_uf_nome"),
    ("microrregiao.mesorregiao.UF.regiao.id", "microregiao_mesoregiao_uf_regiao_id"),
    ("microrregiao.mesorregiao.UF.regiao.sigla", "microregiao_mesoregiao_uf_regiao_sigla"),
    ("microrregiao.mesorregiao.UF.regiao.nome", "microregiao_mesoregiao_uf_regiao_nome"),
    ("regiao_imediata.id", "regiao_imediata_id"),
    ("regiao_imediata.nome", "regiao_imediata_nome"),
    ("regiao_imediata.regiao_intermediaria.id", "regiao_imediata_intermediaria_id"),
    ("regiao_imediata.regiao_intermediaria.nome", "regiao_imediata_intermediaria_nome"),
    ("regiao_imediata.regiao_intermediaria.UF.id", "regiao_imediata_intermediaria_uf_id"),
    ("regiao_imediata.regiao_intermediaria.UF.sigla", "regiao_imediata_intermediaria_uf_sigla"),
    ("regiao_imediata.regiao_intermediaria.UF.nome", "regiao_imediata_intermediaria_uf_nome"),
    ("regiao_imediata.regiao_intermediaria.UF.regiao.id", "regiao_imediata_intermediaria_uf_regiao_id"),
    ("regiao_imediata.regiao_intermediaria.UF.regiao.sigla", "regiao_imediata_intermediaria_uf_regiao_sigla"),
    ("regiao_imediata.regiao_intermediaria.UF.regiao.nome", "regiao_imediata_intermediaria_uf_regiao_nome"),
]

# Lake layout: (layer, table name in the layer's SQL schema, path within the lake root).
LAKE_TABLES: list[tuple[str, str, str]] = [
    ("bronze", "estado", "bronze/ibge/estado"),
    ("bronze", "municipio", "bronze/ibge/municipio"),
    ("bronze", "indicadores_fluxo_educacao_superior", "bronze/inep/educacao_superior/indicadores_fluxo_educacao_superior"),
    ("silver", "estado", "silver/dado_geografico/estado"),
    ("silver", "municipio", "silver/dado_geografico/municipio"),
    ("silver", "indicadores_fluxo_educacao_superior", "silver/educacao_superior/indicadores_fluxo_educacao_superior"),
    ("gold", "indicadores_fluxo_educacao_superior", "gold/educacao_superior/indicadores_fluxo_educacao_superior"),
]

# Short report names of the seven tables, in refresh order.
REPORT_NAMES = ["bronze_estado", "bronze_municipio", "bronze_fluxo", "silver_estado", "silver_municipio", "silver_fluxo", "gold_fluxo"]
