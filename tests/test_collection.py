import datetime as dt
import http.client
import json
import os
import time
import urllib.request
import uuid

from pregao.plans import collection
from pregao.session import new_run_dir
from pregao.sources import paged_api
from pregao.sources.paged_api import ContractsApiSource, HttpTransport, Share, fetch


class _Flaky:
    """A made-up transport: no answer, a cut-off one, an error, then a whole answer."""

    def __init__(self):
        self.answers = [(0, ""), (200, '{"data": [{"numero'), (503, ""), (200, '{"data": [{"numeroControlePNCP": "X"}], "totalPaginas": 1, "totalRegistros": 1}')]

    def get(self, params):
        return self.answers.pop(0)


def test_fetch_retries_every_broken_answer():
    assert fetch(_Flaky(), "2024_01", 1, backoff=0.0) == (200, 1, 1, '[{"numeroControlePNCP": "X"}]')
    assert fetch(_Flaky(), "2024_01", 1, attempts=2, backoff=0.0)[0] == paged_api.BROKEN


def test_an_answer_that_breaks_off_is_no_answer(monkeypatch):
    class Cut:
        status = 200
        __enter__ = lambda self: self
        __exit__ = lambda self, *_: None

        def read(self):
            raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr(urllib.request, "urlopen", lambda *_, **__: Cut())
    assert HttpTransport({"url": "http://nowhere.invalid"}).get({}) == (paged_api.NO_ANSWER, "")


def test_shares_deal_out_every_page_once():
    ranges = [("2024_01", 51, 57), ("2024_02", 1, 1), ("2024_03", 1, 12)]
    shares = [list(Share(k, 5, ranges).pages()) for k in range(5)]
    assert sorted(sum(shares, [])) == [(m, p) for m, a, b in ranges for p in range(a, b + 1)]
    assert {len(s) for s in shares} == {4}


def _made_up_source(folder):
    """An API whose months and faults are files in a folder: pages.json has each month's pages, broken.json pages that fail."""

    class Transport:
        def __init__(self, options):
            pass

        def get(self, params):
            month, page, began = params["dataInicial"][:6], params["pagina"], time.time()
            pages = json.load(open(f"{folder}/pages.json")).get(month, 0)
            time.sleep(0.002)
            with open(f"{folder}/asked/{uuid.uuid4().hex}", "w") as f:
                json.dump([month, page, began, time.time(), os.getpid()], f)
            if [month, page] in json.load(open(f"{folder}/broken.json")):
                return 500, ""
            return 200, json.dumps({"data": [{"numeroControlePNCP": f"{month}-{page}"}] if page <= pages else [], "totalPaginas": pages, "totalRegistros": pages})

    class Source(ContractsApiSource):
        transport = Transport

        @classmethod
        def name(cls):
            return "made_up_api"

    return Source


def test_collection_from_the_api_resumes_with_unfinished_blocks(spark, tmp_path, monkeypatch):
    folder, out = str(tmp_path), new_run_dir(spark, "test-api")
    os.mkdir(f"{folder}/asked")

    def serve(pages, broken=()):
        json.dump(pages, open(f"{folder}/pages.json", "w"))
        json.dump(list(broken), open(f"{folder}/broken.json", "w"))

    def run():
        """Manifests, and the pages asked for apart from the probes of first pages."""
        found = collection.collect_from_api(
            spark, out, {"pause": "0", "backoff": "0", "blocks_per_batch": "6"}, dt.date(2024, 10, 5), dt.date(2024, 1, 1), _made_up_source(folder)
        )
        manifests = {r.mes_coleta: (r.status, r.paginas, r.registros) for r in found.collect()}
        asked = [json.load(open(f"{folder}/asked/{x}")) for x in os.listdir(f"{folder}/asked")]
        for x in os.listdir(f"{folder}/asked"):
            os.remove(f"{folder}/asked/{x}")
        return manifests, asked

    pages = {"202401": 230, "202402": 3, "202409": 60}
    serve(pages, [["202401", 120]])
    manifests, asked = run()
    assert {(m, p) for m, p, *_ in asked} >= {(m, p) for m, n in pages.items() for p in range(1, n + 1)}
    assert max(sum(a <= t < b for _, _, a, b, _ in asked) for _, _, t, _, _ in asked) <= 5
    assert manifests["2024_01"] == ("falha", 230, 229) and manifests["2024_02"] == ("ok", 3, 3)
    assert manifests["2024_03"] == ("ok", 1, 0) and len(manifests) == 10

    # The service is well again, and a recent month has grown.
    serve(pages | {"202409": 61})
    manifests, asked = run()
    again = {(m, p) for m, p, *_ in asked if p > 1}
    assert again == {("202401", p) for p in range(101, 231)} | {("202409", p) for p in range(51, 62)}
    assert manifests["2024_01"] == ("ok", 230, 230) and manifests["2024_09"] == ("ok", 61, 61)
    assert not {(m, p) for m, p, *_ in run()[1] if p > 1}
    landed = collection.landed_pages(spark, out)
    assert landed.count() == landed.select("mes_coleta", "pagina").distinct().count() == 230 + 3 + 61 + 7


def test_collected_pages_land_with_their_manifests(spark):
    # Made-up landed pages: month 2024_02 has a page cut off mid-write.
    rows = [
        ("2024_01", 1, '[{"numeroControlePNCP": "A"}, {"numeroControlePNCP": "B"}]'),
        ("2024_01", 2, '[{"numeroControlePNCP": "C"}]'),
        ("2024_01", 3, "[]"),
        ("2024_02", 1, '[{"numeroControlePNCP": "D"'),
    ]
    pages = spark.createDataFrame([(*r, dt.datetime(2024, 3, 1)) for r in rows], "mes_coleta string, pagina int, conteudo string, gravado_em timestamp_ntz")
    found = {r.mes_coleta: r for r in collection.land_collected(pages, new_run_dir(spark, "test-landed")).collect()}
    assert (found["2024_01"].status, found["2024_01"].paginas, found["2024_01"].registros, found["2024_01"].paginas_vazias) == ("ok", 3, 3, 1)
    assert (found["2024_02"].status, found["2024_02"].paginas_ilegiveis) == ("falha", 1)


def test_resumed_collection_fetches_only_unfinished_months(spark):
    # Made-up answers: month 01 needs a second request and has an empty page, 02 never gives its second page in five
    # requests, 03 has no data, and 04 is not selected.
    answers = [("2024_01", 1, 1, None), ("2024_01", 1, 3, 200), ("2024_01", 2, 1, 200), ("2024_02", 1, 1, 200), ("2024_04", 1, 1, 200)]
    answers += [("2024_02", 2, n, 503) for n in range(1, 6)] + [("2024_02", 2, 6, 200)]
    records = [("2024_01", 1, 0, "A"), ("2024_01", 1, 0, "A"), ("2024_01", 1, 1, "B"), ("2024_02", 1, 0, "C"), ("2024_04", 1, 0, "D")]
    plan = spark.createDataFrame(
        [(f"2024_0{n}", n < 4, "sem_manifesto" if n < 4 else None, None) for n in range(1, 5)], "mes_coleta string, buscar boolean, motivo string, fonte_paginas int"
    )
    given = spark.createDataFrame(answers, "mes_coleta string, pagina int, tentativa int, http_status int")
    held = spark.createDataFrame(records, "mes_coleta string, pagina int, posicao int, id string")
    out = new_run_dir(spark, "test-resumed")

    def run(answers):
        return sorted(tuple(r) for r in collection.resume_collection(plan, answers, held, out, months_at_once=2).collect())

    assert run(given) == [
        ("2024_01", "sem_manifesto", "ok", 2, 2, 1, 3),
        ("2024_02", "sem_manifesto", "falha", None, None, None, None),
        ("2024_03", "sem_manifesto", "ok", 0, 0, 0, 0),
    ]
    assert {r.id for r in spark.read.parquet(f"{out}/paginas").collect()} == {"A", "B", "C"}
    # The source has recovered; only the month that failed is fetched again.
    assert run(given.where("http_status = 200")) == [("2024_02", "sem_manifesto", "ok", 2, 1, 1, 2)]
    assert run(given) == []
    # The source now reports a third page of the first month, so that month is fetched again.
    plan = spark.createDataFrame([("2024_01", True, "mais_paginas", 3)], plan.schema)
    assert [r[0] for r in run(given)] == ["2024_01"]
