"""Parameterised requests over the gold star, with the bounds each one accepts.

A request names a route and its parameters; the route's bounds are checked
before any plan is built, and the answer is a lazy DataFrame. `workload`
answers a list of requests as one table of JSON rows, so a batch of
requests is one distributed job rather than a loop of collects.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.plans import analytics as A
from pregao.plans.star import Star


@dataclass(frozen=True)
class Route:
    handler: Callable[..., DataFrame]
    bounds: Mapping[str, tuple[int, int | None]] = field(default_factory=dict)
    text_min: Mapping[str, int] = field(default_factory=dict)


# Routes of the analytics service and the inclusive bounds of their parameters.
ROUTES: dict[str, Route] = {
    "resumo": Route(A.kpi_summary),
    "q1": Route(A.yearly_by_type, {"ano_inicio": (2000, 2100), "ano_fim": (2000, 2100)}),
    "q2": Route(A.top_buyers, {"n": (1, 100)}),
    "q3": Route(A.supplier_pareto, {"n": (5, 100)}),
    "q4": Route(A.monthly_seasonality, {"ano_inicio": (2000, 2100), "ano_fim": (2000, 2100)}),
    "q5": Route(A.active_commitments),
    "q6": Route(A.education_buyers, {"n": (1, 200)}),
    "q7": Route(A.buyer_top_contracts, {"n": (1, 500)}),
    "q8": Route(A.amendments),
    "q9": Route(A.publication_delay),
    "q10": Route(A.median_by_type),
    "q11": Route(A.contract_splitting, {"min_contratos": (2, None)}),
    "q12": Route(A.ticket_by_category),
    "q13": Route(A.buyer_root_concentration, {"n": (5, 50)}),
    "busca_orgao": Route(A.search_buyer, {"n": (1, 500)}, {"nome": 3}),
    "busca_fornecedor": Route(A.search_supplier, {"n": (1, 500)}, {"nome": 3}),
}

DEFAULT_REQUESTS: list[tuple[str, dict]] = [
    ("resumo", {}),
    ("q1", {}),
    ("q2", {"n": 10}),
    ("q3", {"n": 20}),
    ("q4", {}),
    ("q5", {}),
    ("q6", {"n": 20}),
    ("q7", {"n": 100}),
    ("q8", {}),
    ("q9", {}),
    ("q10", {}),
    ("q11", {"min_contratos": 5}),
    ("q12", {}),
    ("q13", {"n": 15}),
    ("busca_orgao", {"nome": "saúde", "n": 50}),
    ("busca_fornecedor", {"nome": "comercio", "n": 50}),
]


class BadRequest(ValueError):
    pass


def check(route: str, params: Mapping) -> Route:
    if route not in ROUTES:
        raise BadRequest(f"unknown route {route!r}")
    r = ROUTES[route]
    for name, value in params.items():
        if name in r.bounds:
            lo, hi = r.bounds[name]
            if not isinstance(value, int) or value < lo or (hi is not None and value > hi):
                raise BadRequest(f"{route}: {name}={value!r} outside [{lo}, {hi if hi is not None else '∞'}]")
        elif name in r.text_min:
            if not isinstance(value, str) or len(value) < r.text_min[name]:
                raise BadRequest(f"{route}: {name} needs at least {r.text_min[name]} characters")
        else:
            raise BadRequest(f"{route}: unknown parameter {name!r}")
    for name in r.text_min:
        if name not in params:
            raise BadRequest(f"{route}: {name} is required")
    return r


def serve(star: Star, route: str, params: Mapping | None = None) -> DataFrame:
    """The answer to one request, after its bounds are checked."""
    params = dict(params or {})
    return check(route, params).handler(star, **params)


def workload(star: Star, requests: Sequence[tuple[str, Mapping]] = DEFAULT_REQUESTS) -> DataFrame:
    """Answers to many requests as (rota, parametros, linha) rows, linha being the row as JSON."""
    out = None
    for route, params in requests:
        answer = serve(star, route, params)
        rows = answer.select(
            F.lit(route).alias("rota"),
            F.lit(json.dumps(dict(params), ensure_ascii=False, sort_keys=True)).alias("parametros"),
            F.to_json(F.struct(*answer.columns)).alias("linha"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
