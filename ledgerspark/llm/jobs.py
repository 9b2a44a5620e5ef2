"""Runnable corpus jobs: each applies one operator to a whole table of a folder and returns its result for each row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import byte_pair_coder, exact_dedup, hard_negatives, language_id, line_dedup, piece_coder, secret_scan, simhash_dedup, source_divergence, source_mix, url_filter
from ledgerspark.sources.warehouse import ensure_checkpoint_dir

URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
TEXTS_PER_BATCH = 500
BYTES_PER_BATCH = 1 << 23


def prepare(spark: SparkSession) -> str:
    """Set a session up for long texts, and return its shared checkpoint folder, on which the operators rely.

    The folder is set from the warehouse root where it is not set. Texts go to the Python workers in small batches: a worker
    holds a batch several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    return ensure_checkpoint_dir(spark)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document has and loses as boilerplate, and the hash of what stays."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url is blocked or allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, from which no model learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of each document, by a model of the labelled documents that are not held out."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id")))
    model = language_id.learn_languages(documents.filter("not held_out"))
    found = documents.select("doc_id", "held_out", language_id.identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")


def piece_model() -> bytes:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return piece_coder.load_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and the hash of the text decoded from them."""
    model = piece_model()
    encoded = _table(spark, source_dir, "documents").select("doc_id", piece_coder.encode(model, F.col("text")).alias("pieces"))
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha2(piece_coder.decode(model, F.col("pieces")), 256).alias("decoded_sha256"))


def byte_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many byte-level BPE tokens each document has, and the hashes of their ids and of the bytes decoded from them."""
    ranks = piece_coder.load_model(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_RANKS))
    text = F.coalesce("text", F.lit(""))
    encoded = _table(spark, source_dir, "documents").select("doc_id", byte_pair_coder.encode(ranks, text).alias("ids"))
    decoded = byte_pair_coder.decode(ranks, F.col("ids"))
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    documents = _table(spark, source_dir, "documents")
    text = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text")
    sized = documents.select("doc_id", source_mix.word_count(F.col("text")).alias("size"), F.array("source").alias("sources"), text)
    taken, sources = source_mix.mix(sized, SOURCE_WEIGHTS, chosen_by=F.coalesce("doc_id", "text"))
    totals = F.broadcast(spark.createDataFrame([(s, *x) for s, x in sources.items()], "source string, source_size long, target double"))
    return taken.join(totals, F.col("sources")[0].eqNullSafe(F.col("source"))).select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document the copy that stays of all texts equal but for white space."""
    return exact_dedup.mark_copies(_table(spark, source_dir, "documents").select("doc_id", "text"))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in each document: counts by pattern, and all spans."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", secret_scan.find_secrets(secret_scan.learn_formats(documents), F.col("text")).alias("found"))
    kinds = F.transform("found.base", lambda x: F.substring_index(x, ":", 1))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(F.array_join("found.base", ","), 256).alias("base_sha256"), F.array_join("found.spans", ",").alias("spans"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash, and the smallest doc_id of its group of near copies."""
    found = simhash_dedup.near_duplicates(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; one label in seven is moved on by one, so that labels and vectors disagree at times."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), moved.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("id") % 100 == 0)


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the words of each source are from those of the other sources of its language, and which terms are typical of it."""
    return source_divergence.divergence(_table(spark, source_dir, "documents"))
