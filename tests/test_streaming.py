import os

from pregao.plans.incremental import Warehouse
from pregao.plans.silver import silver_contracts
from pregao.session import new_run_dir
from pregao.streaming import ingest
from tests.rows import raw_frame, record


def test_stream_keeps_lowest_copy_across_batches_and_restarts(spark):
    # made-up records; the lowest copy of A arrives in the last file
    files = [
        [record("2024_01", 2, 0, numeroControlePNCP="A", valorGlobal="20"), record("2024_01", 1, 1, numeroControlePNCP="B", valorGlobal="30000000000")],
        [record("2024_01", 1, 9, numeroControlePNCP="B", valorGlobal="5"), record("2024_02", 1, 0, numeroControlePNCP="A", valorGlobal="7")],
        [record("2024_01", 1, 0, numeroControlePNCP="A", valorGlobal="10")],
    ]
    src = new_run_dir(spark, "test-stream-src")
    root = new_run_dir(spark, "test-stream-out")
    for i, recs in enumerate(files[:2]):
        raw_frame(spark, recs).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    ingest.start_silver_ingest(ingest.read_raw_stream(spark, os.path.join(src, "*")), root).awaitTermination()
    raw_frame(spark, files[2]).coalesce(1).write.parquet(os.path.join(src, "part2"))
    ingest.start_silver_ingest(ingest.read_raw_stream(spark, os.path.join(src, "*")), root).awaitTermination()
    got = sorted((r.ano_mes_coleta, r.id, r.valor_global) for r in ingest.read_ingested(spark, root).collect())
    expect = sorted(
        (r.ano_mes_coleta, r.id, r.valor_global)
        for r in silver_contracts(raw_frame(spark, [r for f in files for r in f])).collect()
    )
    assert got == expect == [("202401", "A", 10.0), ("202402", "A", 7.0)]


def test_a_batch_rewrites_only_its_months(spark):
    # Made-up records; the second batch brings a higher copy, a new contract and another spelling of an id.
    wh = Warehouse(spark, new_run_dir(spark, "test-merge"))
    one = [record("2024_01", 1, 0, numeroControlePNCP="A", valorGlobal="1"), record("2024_02", 1, 0, numeroControlePNCP="A", valorGlobal="2")]
    two = [record("2024_02", 1, 1, numeroControlePNCP=x, valorGlobal="3") for x in ("A", "B", " A", None)]
    assert ingest.merge_batch(wh, raw_frame(spark, one)) == ["202401", "202402"]
    before = {r.ano_mes_coleta: r.carga for r in wh.current("silver").collect()}
    assert ingest.merge_batch(wh, raw_frame(spark, two)) == ["202402"]
    after = {r.ano_mes_coleta: r.carga for r in wh.current("silver").collect()}
    assert after["202401"] == before["202401"] and after["202402"] > before["202402"]
    found = ingest.read_ingested(spark, wh.root).where("ano_mes_coleta = '202402'")
    assert sorted((r.id, r.valor_global) for r in found.collect()) == [("", 3.0), ("A", 2.0), ("A", 3.0), ("B", 3.0)]
    assert ingest.merge_batch(wh, raw_frame(spark, [])) == []
