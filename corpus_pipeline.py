"""From raw documents to token ids: language, near duplicates, benchmark items, secrets, encoding.

Each stage takes (spark, docs, input_dir) and returns the documents it keeps, with the columns of
the documents table; the last returns token ids. ``run`` writes every stage's result to shared
storage and hands the written table to the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import bpe, decontaminate, language_id, secret_scan, simhash
from tunestar.llm.components import connected
from tunestar.session import materialize
from tunestar.sources.tables import read_input

SHINGLE_WORDS = 3
MOST_BITS = 3


def known_language(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the labels of ``docs`` train the model.

    A text between two close languages is in one of them, so how sure the choice is does not matter.
    Without any label nothing can be recognised, so nothing is dropped but letterless texts.
    """
    model = language_id.train(docs)
    if model.families is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs.withColumn("_doc", F.struct(*docs.columns)).select("_doc", "text"), model)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("_doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by id and text: different texts that share an id both stay, and of
    repeated rows one. Documents without an id stay.
    """
    row = ["doc_id", "text_hash"]
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    prints = hashed.where("doc_id IS NOT NULL").select(*row, simhash.fingerprint("text", SHINGLE_WORDS).alias("code"))
    prints = materialize(prints, "fingerprints")
    codes = materialize(prints.select("code").distinct(), "distinct-fingerprints")
    # Fingerprints are linked by themselves, as an id may stand for several texts.
    linked = connected(simhash.links(codes.select(F.col("code").alias("id"), "code"), MOST_BITS)).withColumnRenamed("id", "code")
    members = prints.join(linked, "code", "left").groupBy(F.coalesce("component", "code").alias("component"), *row)
    members = materialize(members.agg(F.count("*").alias("copies")), "near-duplicate-groups")
    firsts = members.groupBy("component").agg(F.min(F.struct(*row)).alias("first"), F.sum("copies").alias("rows")).where("rows > 1")
    surplus = members.join(firsts, "component").select(*row, "copies", (F.struct(*row) == F.col("first")).alias("stays"))
    surplus = materialize(surplus.where("NOT stays OR copies > 1"), "surplus-documents")
    kept = hashed.join(surplus, row, "left_anti").select(docs.columns)
    repeated = surplus.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(hashed.join(repeated.select(*row), row, "left_semi").dropDuplicates(row).select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, re-parameterised ones included."""
    # Texts are told apart by their hash, as an id may stand for several.
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    leaks = decontaminate.contaminated(hashed.select(F.col("text_hash").alias("doc_id"), "text"), read_input(spark, input_dir, "benchmark"))
    # Once written, the hashes have a known size, and Spark need not shuffle the texts to leave them out.
    leaks = materialize(leaks.select(F.col("doc_id").alias("text_hash")).distinct(), "contaminated-documents")
    return hashed.join(leaks, "text_hash", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace secrets within the texts; every document stays."""
    found = secret_scan.scan(docs.withColumn("_doc", F.struct(*docs.columns)).select("_doc", "text"))
    clean = found.select("_doc", secret_scan.redact(F.col("text"), F.col("spans")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    return clean.select(*(changed.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and their number."""
    # Executors still hold what earlier stages left in memory, so this one remembers less.
    return bpe.encode(docs.select("doc_id", "text"), remembered=150_000).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark items", without_benchmarks),
    ("secrets", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_input(spark, input_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir), name.replace(" ", "-"))
    return docs
