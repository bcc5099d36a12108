"""From raw documents to training shards, in five stages.

Each stage is a function of (session, documents, folder of the other tables) and sees all that the
one before it kept. ``run`` writes every stage's result to the shared folder and reads it again, so
a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, language, mixing, sharding, simhash
from tessera.llm.common import documents, stored
from tessera.sources.tables import read_table

SHARDS = 16


def _beside(docs: DataFrame) -> DataFrame:
    """Whole rows in the column ``row``, so that results can be added whatever columns they have."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go."""
    found = language.identify_languages(_beside(docs), language.fit_languages(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mixture of good and poor text asks for: mostly once, some not at all."""
    found = mixing.mix(_beside(docs), mixing.quality_domains(spark, base_dir), mixing.QUALITY_TARGETS)
    return found.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with their ``shard``; shards hold nearly equal bytes, and equal texts stay together."""
    return sharding.assign_shards(docs, sharding.text_group(), sharding.text_size(), SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark leaks", unseen_benchmarks),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = documents(spark, base_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
