"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask and encode a text corpus.

``run`` applies the stages in order, each to what the one before it kept. All
stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.byte_pairs import encode_texts, vocabulary_file
from fleetlens.llm.common import fresh, named, stored, table
from fleetlens.llm.decontamination import contamination, is_contaminated
from fleetlens.llm.jaccard_join import near_duplicates
from fleetlens.llm.personal_data import masked, personal_data
from fleetlens.llm.quality import score_texts, train

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality rules, learned from the table ``labels``, reject. Null and empty texts are scored too."""
    score = fresh(docs, "score")
    model = train(docs, table(spark, sf_dir, "labels"))
    return score_texts(docs, model, docs.columns, score=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one of smallest id.

    Texts without a word belong to no group and stay. Of rows equal in id and text one stays, empty ones included.
    """
    # The id alone may be null or repeated; with a hash of the text it tells rows apart that differ.
    text_hash = fresh(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    name = fresh(hashed, "row")
    hashed = hashed.withColumn(name, F.struct(F.col("doc_id"), F.col(text_hash).alias("text_hash")))
    found = stored(near_duplicates(hashed, keep=[name]).select(F.col(name).alias("row"), "class_key").where("class_key is not null"))
    first = stored(found.groupBy("class_key").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1"))
    dropped = stored(found.join(first, "class_key").where("row <> first").select(F.col("row").alias(name)).distinct())
    # Which rows go is settled without their texts. Only texts of rows that repeat are moved to be compared.
    repeated = stored(hashed.groupBy(name).count().where("count > 1").select(name))
    kept = hashed.join(dropped, name, "left_anti")
    kept = kept.join(repeated, name, "left_anti").unionByName(kept.join(repeated, name, "left_semi").dropDuplicates([name]))
    return kept.select(*(named(kept, c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = contamination(docs, table(spark, sf_dir, "benchmark"))
    bad = stored(found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id", "text_hash").distinct())
    return docs.join(bad, named(docs, "doc_id").eqNullSafe(bad["doc_id"]) & (F.xxhash64(named(docs, "text")) == bad["text_hash"]), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by the name of their kind, and bring the text length up to date."""
    spans = fresh(docs, "spans")
    found = personal_data(docs, docs.columns, spans=spans)
    found = found.withColumn("text", masked(F.col("text"), F.col(spans))).drop(spans)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, as packed little-endian unsigned 32-bit integers, with their number and the text's origin."""
    coded = encode_texts(docs, vocabulary_file(), ["doc_id", "lang", "source"])
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
