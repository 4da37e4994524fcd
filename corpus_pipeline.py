"""Turn raw documents into a tokenized training corpus.

The stages run in order, each on all that the one before kept; every result is written as
Parquet and read again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payout_analytics.llm import decontamination, queries, simhash_dedup, source_mixing, token_shards, toxicity
from payout_analytics.llm.batches import stored, tokenizer_path
from payout_analytics.session import run_dir
from payout_analytics.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones among them, doesn't reject."""
    return toxicity.remove_toxic(docs, queries.toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources get their target shares, in random order."""
    return source_mixing.mix_sources(docs, source_mixing.repetition_rates(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus as token shards in its mixed order; returns each document's place, size and checksum as read back from them."""
    path = run_dir(spark, "corpus-tokens")
    token_shards.write_shards(docs, tokenizer_path("word_bpe_49k.json"), path, by_id=False)
    return token_shards.shard_documents(token_shards.read_shards(spark, path))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
