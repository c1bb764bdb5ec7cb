"""The published labels of the gold table, written out."""

from edulake.plans.flow import gold_flow

EXPECTED = {
    "categoria_administrativa": {1: "Pública Federal", 2: "Pública Estadual", 3: "Pública Municipal", 4: "Privada com Fins Lucrativos", 5: "Privada sem Fins Lucrativos", 6: "Outras", 7: "Especial"},
    "organizacao_academica": {1: "Universidade", 2: "Centro Universitário", 3: "Faculdade", 4: "Instituto Federal de Educação, Ciência e Tecnologia", 5: "Centro Federal de Educação Tecnológica", 6: "Outras"},
    "tipo_grau_academico": {1: "Bacharelado", 2: "Licenciatura", 3: "Tecnológico", 4: "Outros"},
    "tipo_modalidade_ensino": {1: "Presencial", 2: "Curso a Distância", 3: "Outros"},
}


def test_every_code_has_its_label(spark):
    silver = spark.createDataFrame([(i,) * 4 for i in range(1, 8)], ", ".join(f"{c} int" for c in EXPECTED))
    rows = gold_flow(silver).collect()
    for column, labels in EXPECTED.items():
        got = {r[f"codigo_{column}"]: r[f"nome_{column}"] for r in rows}
        assert {code: got[code] for code in labels} == labels
