import os

from pregao.plans.raw import raw_page_scan
from pregao.session import new_run_dir
from pregao.sources.pages import read_page_files


def test_page_files_round_trip(spark):
    root = new_run_dir(spark, "test-page-files")
    # made-up landed pages, including a truncated file and a manifest that is not a page
    files = {
        "2024_01/pagina_0001.json": '[{"numeroControlePNCP": "A", "valorGlobal": 10.50}]',
        "2024_01/pagina_0002.json": '[{"numeroControlePNCP": "B"',
        "2024_02/pagina_0001.json": "[]",
        "2024_02/_manifesto.json": '{"status": "ok"}',
    }
    for name, body in files.items():
        os.makedirs(os.path.join(root, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    pages = read_page_files(spark, root)
    got = sorted((r.arquivo, r.mes_coleta, r.pagina) for r in pages.collect())
    assert got == [("2024_01/pagina_0001.json", "2024_01", 1), ("2024_01/pagina_0002.json", "2024_01", 2),
                   ("2024_02/pagina_0001.json", "2024_02", 1)]
    rows = raw_page_scan(pages).collect()
    assert [(r.mes_coleta, r.pagina, r.posicao, r.numeroControlePNCP, r.valorGlobal) for r in rows] == [
        ("2024_01", 1, 0, "A", "10.50")
    ]
