"""Prepares a table of documents for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, and all but the last return the columns of documents
(doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import jobs, language_id, line_dedup, piece_coder, simhash_dedup, source_mix

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set lang to the language found; documents without any text in a known language go. All stay if no document has a label."""
    jobs.prepare(spark)
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs.select(*COLUMNS)
    found = docs.withColumn("found", language_id.identify(model, F.col("text")))
    return found.filter(F.col("found.lang") != language_id.UNDETERMINED).withColumn("lang", F.col("found.lang")).select(*COLUMNS)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many documents share."""
    jobs.prepare(spark)
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: one with the smallest doc_id, or any if all are null.

    Documents are told apart by a row number, as doc_id may be null or repeated. The checkpoint fixes the numbers.
    """
    jobs.prepare(spark)
    rows = docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")).checkpoint()
    groups = simhash_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), shingle_words=3, max_distance=3)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights; a document used twice comes back as two rows.

    A document without doc_id is chosen by its text.
    """
    jobs.prepare(spark)
    size = source_mix.word_count(F.col("text"))
    chosen_by = F.coalesce("doc_id", F.xxhash64("text"))
    mixed = source_mix.with_copies(docs.select(*COLUMNS), chosen_by, size, F.array("source"), jobs.SOURCE_WEIGHTS)
    used = mixed.filter((F.col("copies") > 0) & (size > 0))
    return used.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    jobs.prepare(spark)
    return docs.withColumn("pieces", piece_coder.encode(jobs.piece_model(), F.col("text"))).withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; each stage's result is written to the shared checkpoint folder."""
    folder = f"{jobs.prepare(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
