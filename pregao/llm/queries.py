"""Each operator applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm import copies, credentials, filter_audit, hard_negatives, main_text, neighbours, packing, private_data, quality, simhash, subwords, toxicity, vectors
from pregao.llm.tables import read

#: Texts count as good or toxic from this probability on.
DECIDED = 0.7
#: Code points of one packed training sequence.
SEQUENCE_CHARS = 8192


def _part(doc_id: Column, parts: int) -> Column:
    """Which of the equal parts of the corpus a document falls in; one part's labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % parts


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, folder, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every vector; one vector of each group is kept."""
    found = vectors.near_duplicates(read(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    found = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= DECIDED).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of training."""
    docs, held_out = read(spark, folder, "documents"), _part(F.col("doc_id"), 4) == 2
    model = quality.fit(docs, read(spark, folder, "labels").where(~held_out))
    return _scored(docs, model.score(F.col("text")), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    docs, held_out = read(spark, folder, "documents"), _part(F.col("doc_id"), 3) == 1
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out))
    return _scored(docs, model.score(F.col("text")), held_out)


def _span_digest(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Number of spans of each base kind, a digest of the base spans, and all spans as text, of documents with their spans in `found`."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    spans = F.col("found")
    base = F.filter(spans, lambda s: s["kind"].isin(*base_kinds))
    counts = [number(spans, kind).alias(f"n_{kind}") for kind in base_kinds]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = read(spark, folder, "documents").select("doc_id", private_data.find_spans(F.col("text")).alias("found"))
    return _span_digest(found, private_data.BASE_KINDS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = read(spark, folder, "documents")
    ranks = credentials.common_words(docs)
    return _span_digest(docs.select("doc_id", credentials.find_spans(F.col("text"), ranks).alias("found")), credentials.BASE_KINDS)


def document_filters(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The documents with their numbers of words, and the filters of the audit by letter.

    A: under 50 words. B: under 65 % of the words are different. C: over 5 % of
    the characters are capitals A-Z. D: holds one of #$%&*|.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumn("words", F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), ""))
    counted = words.withColumns({"n_words": F.size("words"), "n_different": F.size(F.array_distinct("words"))}).drop("words")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return counted, {
        "A": F.col("n_words") < 50,
        "B": F.col("n_different") * 100 < F.col("n_words") * 65,
        "C": capitals * 100 > F.length(text) * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What four text filters and the removal of exact copies do to each source, in every order."""
    docs, filters = document_filters(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return filter_audit.audit(docs, read(spark, folder, "labels"), filters, F.col("source"))


def anchor_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, where every seventh vector carries the next label instead of its own."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(read(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def packable(docs: DataFrame) -> DataFrame:
    """Lengths, sources and groups of equal or nearly equal texts of documents, as packing takes them."""
    return copies.grouped(docs.select("doc_id", "source", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("length"), "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of every piece of every document."""
    return packing.pack(packable(read(spark, folder, "documents")), SEQUENCE_CHARS)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Subword ids of every document and whether they decode to its text; long texts have one row per chunk."""
    return subwords.encode(read(spark, folder, "documents"), subwords.Vocabulary.load())
