import numpy as np

from pregao import jobs


def _rank_range(sorted_vals, value):
    lo = int(np.searchsorted(sorted_vals, value, side="left")) + 1
    hi = int(np.searchsorted(sorted_vals, value, side="right"))
    return lo, hi


def test_approx_median_is_a_value_within_rank_tolerance(spark, small):
    star = jobs.star(spark, small)
    fact = star.fact.where("valor_global > 0").join(star.types, "id_modalidade", "left").collect()
    groups = {}
    for r in fact:
        groups.setdefault(r.nome_modalidade or "Não informado", []).append(float(r.valor_global))
    for r in jobs.approx_median_by_type(spark, small).collect():
        vals = np.sort(groups[r.modalidade])
        n = len(vals)
        lo, hi = _rank_range(vals, r.mediana)
        assert lo <= hi, "the estimate must be one of the group's values"
        target = (n + 1) / 2
        # With an even count and distinct middle values no value sits at rank (n + 1) / 2; the nearest
        # values are half a rank away, so half a rank is added to the tolerance for even counts.
        slack = 0.01 * n + (0.5 if n % 2 == 0 else 0.0)
        assert lo - slack <= target <= hi + slack


def test_approx_percentiles_within_rank_tolerance(spark, small):
    silver = jobs.silver_contracts(spark, small).where("valor_global BETWEEN 1 AND 1e10")
    vals = np.sort([r.valor_global for r in silver.collect()])
    n = len(vals)
    row = jobs.approx_value_percentiles(spark, small).collect()[0]
    assert row.n == n
    for name, p in [("p1", 1), ("p5", 5), ("p25", 25), ("p50", 50), ("p75", 75), ("p95", 95), ("p99", 99)]:
        lo, hi = _rank_range(vals, getattr(row, name))
        target = min(max(p / 100 * n, 1), n)
        assert lo <= hi
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_approx_distinct_counts_close_and_exact_when_small(spark, small):
    fact = jobs.star(spark, small).fact.where("valor_global > 0 AND data_assinatura IS NOT NULL").collect()
    exact = {}
    for r in fact:
        e = exact.setdefault(r.data_assinatura.year, (set(), set()))
        if r.cnpj_contratada is not None:
            e[0].add(r.cnpj_contratada)
        if r.orgao_entidade_id is not None:
            e[1].add(r.orgao_entidade_id)
    for r in jobs.approx_distinct_by_year(spark, small).collect():
        f, o = (len(x) for x in exact[r.ano])
        for est, true in ((r.fornecedores_aprox, f), (r.orgaos_aprox, o)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true
