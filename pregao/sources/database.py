"""Export of the star to a relational database, a month at a time.

Every task inserts its rows into a staging table and commits them there under a
number of its own. Only when all tasks are done does one transaction replace
the months' rows in the fact table by the staged ones, so readers see a month
whole or not at all, and other months stay as they are. If a task fails for
good the staged rows are removed and the tables stay untouched. Dimensions come
first and are merged by key, since stored facts refer to them.
"""

from __future__ import annotations

import importlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from pregao.plans.star import Star

BATCH_SIZE = 10_000
#: Table, its frame in the star, and its key.
DIMENSION_TABLES = [
    ("dim_tempo", "calendar", "id_data"),
    ("dim_modalidades", "types", "id_modalidade"),
    ("dim_situacoes", "statuses", "id_situacao"),
    ("dim_orgaos", "buyers", "orgao_entidade_id"),
    ("dim_fornecedores", "suppliers", "cnpj_contratada"),
]


@dataclass
class Staged(WriterCommitMessage):
    """What a finished task has staged."""

    part: str


class StagedWriter(DataSourceWriter):
    """Writes rows to `<table>_carga` and publishes them at once."""

    def __init__(self, source: DatabaseTable, columns: list[str]):
        self.source, self.columns, self.run = source, columns, uuid.uuid4().hex
        options = source.options
        self.table, self.key, self.months = options["table"], options.get("key"), json.loads(options.get("months", "[]"))
        self.mark = options.get("placeholder", "%s")
        self._transact([(f"CREATE TABLE IF NOT EXISTS {self.table}_carga AS SELECT '' AS carga, '' AS parte, t.* FROM {self.table} t WHERE 1 = 0", ())])

    def _transact(self, statements: list[tuple[str, tuple]]) -> None:
        connection = self.source.connect()
        try:
            cursor = connection.cursor()
            for sql, values in statements:
                cursor.execute(sql, values)
            connection.commit()
        finally:
            connection.close()

    def write(self, iterator: Iterator[Row]) -> Staged:
        part, connection = uuid.uuid4().hex, self.source.connect()
        names = ", ".join(["carga", "parte", *self.columns])
        marks = ", ".join([self.mark] * (len(self.columns) + 2))
        try:
            cursor = connection.cursor()
            while batch := [(self.run, part, *row) for row in islice(iterator, BATCH_SIZE)]:
                cursor.executemany(f"INSERT INTO {self.table}_carga ({names}) VALUES ({marks})", batch)
            connection.commit()
        finally:
            connection.close()
        return Staged(part)

    def commit(self, messages: list[Staged | None]) -> None:
        names = ", ".join(self.columns)
        merge = ""
        if self.key:
            changed = ", ".join(f"{c} = excluded.{c}" for c in self.columns if c != self.key)
            merge = f" ON CONFLICT ({self.key}) DO UPDATE SET {changed}"
        publish = [(f"DELETE FROM {self.table} WHERE ano_mes_coleta = {self.mark}", (month,)) for month in self.months]
        # A task that ran twice has staged its rows twice; only the parts reported here count.
        publish += [(f"INSERT INTO {self.table} ({names}) SELECT {names} FROM {self.table}_carga WHERE parte = {self.mark}{merge}", (m.part,)) for m in messages if m]
        self._transact([*publish, self._cleared()])

    def abort(self, messages: list[Staged | None]) -> None:
        self._transact([self._cleared()])

    def _cleared(self) -> tuple[str, tuple]:
        return f"DELETE FROM {self.table}_carga WHERE carga = {self.mark}", (self.run,)


class DatabaseTable(DataSource):
    """`df.write.format("database_table")`; options: table, key or months, and driver and dsn of a DB-API module."""

    @classmethod
    def name(cls) -> str:
        return "database_table"

    def connect(self):
        return importlib.import_module(self.options["driver"]).connect(self.options["dsn"])

    def writer(self, schema, overwrite: bool) -> StagedWriter:
        return StagedWriter(self, schema.names)


def export_star(star: Star, options: dict[str, str], months: list[str] | None = None, connections: int = 16, source: type[DatabaseTable] = DatabaseTable) -> None:
    """Merge the dimensions, then replace the facts of the given months (yyyyMM; all that the star has when None).

    At most `connections` tasks write at once. The tables and their keys must exist.
    """
    spark = star.fact.sparkSession
    spark.dataSource.register(source)

    def save(rows: DataFrame, **more: str) -> None:
        rows.coalesce(connections).write.format(source.name()).options(**options, **more).mode("append").save()

    for table, frame, key in DIMENSION_TABLES:
        save(getattr(star, frame), table=table, key=key)
    if months is None:
        months = sorted(r[0] for r in star.fact.select("ano_mes_coleta").distinct().collect())
    for month in months:
        save(star.fact.where(F.col("ano_mes_coleta") == month), table="fato_contratos", months=json.dumps([month]))


# Workers get this module's classes by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(importlib.import_module(__name__))
