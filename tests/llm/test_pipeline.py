"""Pipeline stages on documents whose doc_id is null or repeated. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(n, text, "en", source, len(text)) for n, text, source in rows], SCHEMA).repartition(3)


def prose(seed):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(10000)}" for _ in range(50))


def test_one_document_of_each_group_stays(spark):
    """Of copies the smallest doc_id stays, once; documents without doc_id stay if they have no copy with one."""
    a, b, c, d, e = map(prose, range(5))
    rows = [(None, a, "s"), (None, b, "s"), (None, b, "s"), (7, c, "s"), (7, c, "s"), (9, d, "s"), (3, d, "s"), (None, d, "s"), (3, e, "s")]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, rows), "")
    assert kept.columns == list(corpus_pipeline.COLUMNS)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, a), (None, b), (7, c), (3, d), (3, e)])


def test_mix_repeats_rows_up_to_the_cap(spark):
    """The small source is used three times, also where doc_id is null or shared; the large one fills the rest."""
    small = [(None, prose(0), "a"), (None, prose(1), "a"), (5, prose(2), "a"), (5, prose(3), "a")]
    large = [(None, prose(n), "b") for n in range(100, 200)]
    uses = Counter(r.text for r in corpus_pipeline.mix_to_weights(spark, table(spark, small + large), "").collect())
    assert [uses[text] for _, text, _ in small] == [3] * 4
    assert sum(uses[text] for _, text, _ in large) == 104 - 12
    assert max(uses[text] for _, text, _ in large) == 1


def test_documents_without_any_label_stay(spark):
    rows = table(spark, [(n, prose(n), "s") for n in range(5)])
    assert corpus_pipeline.keep_known_languages(spark, rows.withColumn("lang", F.lit(None).cast("string")), "").count() == 5


def test_encoded_pieces_come_with_their_number(spark):
    row = corpus_pipeline.encode_pieces(spark, table(spark, [(1, "a b", "s")]), "").first()
    assert row.n_pieces == len(row.pieces) > 0
