import json

import pytest

from pregao import jobs
from pregao.plans import api


def test_bounds_are_checked_before_planning(spark, small):
    star = jobs.star(spark, small)
    with pytest.raises(api.BadRequest):
        api.serve(star, "q2", {"n": 101})
    with pytest.raises(api.BadRequest):
        api.serve(star, "busca_orgao", {"nome": "ab"})
    with pytest.raises(api.BadRequest):
        api.serve(star, "q3", {"n": 4})
    with pytest.raises(api.BadRequest):
        api.serve(star, "nope", {})
    assert api.serve(star, "q2", {"n": 3}).count() <= 3


def test_workload_answers_every_request(spark, small):
    star = jobs.star(spark, small)
    rows = api.workload(star).collect()
    routes = {r.rota for r in rows}
    assert routes <= {r for r, _ in api.DEFAULT_REQUESTS}
    assert "resumo" in routes
    first = json.loads([r.linha for r in rows if r.rota == "resumo"][0])
    assert "total_contratos" in first
