"""Geography jobs against a plain-Python reading of the same responses."""

import json

import pytest

from edulake.plans import geography as G
from edulake.sources.geo_feed import with_validity
from helpers import rows


def _responses(spark, data):
    return [r.asDict() for r in G.responses(spark, data).collect()]


def _valid(r):
    if r["status_code"] != 200 or r["body"] is None:
        return False
    try:
        body = json.loads(r["body"])
    except ValueError:
        return False
    return isinstance(body, list) and all(isinstance(x, dict) for x in body)


def _latest(rs):
    return max(rs, key=lambda r: (r["requested_at"], r["response_id"]))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_quarantine_reasons(spark, data_root, which):
    data = f"{data_root}/{which}"
    want = {}
    for r in _responses(spark, data):
        if r["status_code"] != 200:
            want[r["response_id"]] = "status"
            continue
        try:
            body = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            body = None
        if r["body"] is None or (body is None and r["body"].strip() != "null"):
            want[r["response_id"]] = "unparsable"
        elif not (isinstance(body, list) and all(isinstance(x, dict) for x in body)):
            want[r["response_id"]] = "not_array"
    got = {r.response_id: r.reason for r in G.geo_response_quarantine(spark, data).collect()}
    assert got == want


# made-up bodies: what is JSON, and what only resembles it
BODIES = {
    None: ["[]", " [ ] ", '[{"id":1}]', '[{"id":1},{}]', '[{"id":"a,b]"}]', '[{"id":1e5,"x":[1,[2]]}]', '[{"nome":"' + "é" * 50_000 + '"}]'],
    "not_array": ["{}", "1", "null", '"text"', "[1]", "[null]", "[[]]", '[{"id":1},2]'],
    "unparsable": ["", "  ", None, "[{'id':1}]", '[{"id":NaN}]', "[]],[[", "[],0],[[]", "[],[]", "[{}", "[{}]]", '[{"id":1}] x', "[{id:1}]", '[{"id":01}]', "[{},]", "<html>", '[{"id":1}'],
}


def test_only_json_is_accepted(spark):
    want = {(i, reason) for reason, bodies in BODIES.items() for i, _ in enumerate(bodies)}
    rows_ = [(i, reason, 200, body) for reason, bodies in BODIES.items() for i, body in enumerate(bodies)]
    got = with_validity(spark.createDataFrame(rows_, "i int, want string, status_code int, body string")).collect()
    assert {(r.i, r.reason) for r in got} == want and all(r.reason == r.want for r in got), [(r.body, r.reason) for r in got if r.reason != r.want]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_states_bronze_and_silver(spark, data_root, which):
    data = f"{data_root}/{which}"
    valid = [r for r in _responses(spark, data) if r["feed"] == "estados" and _valid(r)]
    chosen = json.loads(_latest(valid)["body"])

    def text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    want = sorted(
        (text(s.get("id")), s.get("nome"), text((s.get("regiao") or {}).get("id")) if s.get("regiao") is not None else None, s.get("sigla"))
        for s in chosen
    )
    got = sorted((r.id, r.nome, r.regiao.id if r.regiao else None, r.sigla) for r in G.states_bronze_load(spark, data).collect())
    assert got == want
    silver = G.states_silver(spark, data).collect()
    assert len(silver) == len(chosen)
    assert all(r.estado_id is None or isinstance(r.estado_id, int) for r in silver)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_municipalities_silver_one_row_per_id(spark, data_root, which):
    data = f"{data_root}/{which}"
    by_url = {}
    for r in _responses(spark, data):
        if r["feed"] == "municipios" and _valid(r):
            by_url.setdefault(r["url"], []).append(r)
    best = {}
    for rs in by_url.values():
        r = _latest(rs)
        for rec in json.loads(r["body"]):
            order = (r["requested_at"], r["response_id"])
            if rec.get("id") not in best or order > best[rec.get("id")][0]:
                best[rec.get("id")] = (order, rec.get("nome"), (rec.get("microrregiao") or {}).get("id"))
    got = {r.municipio_id: (r.municipio_nome, r.microregiao_id) for r in G.municipalities_silver(spark, data).collect()}
    assert got == {k: (v[1], v[2]) for k, v in best.items()}
    bronze = G.municipalities_bronze_load(spark, data)
    assert [f.name for f in bronze.schema.fields] == ["id", "nome", "microrregiao", "regiao_imediata"]
    assert bronze.schema["regiao_imediata"].dataType["id"].dataType.simpleString() == "int"


def test_failed_feed_fails_the_load(spark):
    # Made-up responses: the only state response is an error page.
    bad = spark.createDataFrame(
        [(1, "estados", "https://example.invalid/estados", None, 503, "text/html", "<html>down</html>")],
        "response_id long, feed string, url string, requested_at timestamp_ntz, status_code int, content_type string, body string",
    )
    with pytest.raises(Exception, match="no valid state response"):
        G.bronze_states(bad).collect()


def test_hierarchy_and_duplicates_and_changes(spark, small):
    problems = rows(G.municipality_hierarchy_check(spark, small))
    assert all(p[2] in ("missing_microrregiao", "uf_mismatch") for p in problems)
    dups = G.dimension_duplicate_keys(spark, small).collect()
    assert all(d.records > 1 for d in dups)
    changes = G.geo_feed_changes(spark, small).collect()
    assert all(c.change in ("added", "removed", "renamed") for c in changes)
    assert all((c.old_nome != c.new_nome) for c in changes if c.change == "renamed")
