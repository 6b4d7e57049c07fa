"""Reading landed page files from their folder layout.

Pages land as <folder>/YYYY_MM/pagina_NNNN.json, one JSON array per file.
Each file is read whole as one row; the month and page come from the file
path and the write time from the file's modification time. Files whose
names start with '_' (such as a month's manifest) are not pages and are
skipped by the file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_PATH = r"/(\d{4}_\d{2})/(pagina_(\d+)\.json)$"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed page files as (arquivo, mes_coleta, pagina, gravado_em, conteudo) rows."""
    files = spark.read.text(f"{folder.rstrip('/')}/*/pagina_*.json", wholetext=True)
    path = F.col("_metadata.file_path")
    month = F.regexp_extract(path, PAGE_PATH, 1)
    return files.select(
        F.concat(month, F.lit("/"), F.regexp_extract(path, PAGE_PATH, 2)).alias("arquivo"),
        month.alias("mes_coleta"),
        F.regexp_extract(path, PAGE_PATH, 3).cast("int").alias("pagina"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("gravado_em"),
        F.col("value").alias("conteudo"),
    )
