"""Ready-to-run jobs of this package over a folder of tables.

Each takes a session and the folder that holds ``documents``, ``labels``, ``benchmark``, ``pages``,
``embeddings`` and ``conversations`` as Parquet data sets, and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_analytics.llm import (
    chat_format,
    decontamination,
    html_extraction,
    manifest,
    quality,
    sentence_pieces,
    simhash_dedup,
    source_mixing,
    token_counts,
    token_shards,
    toxicity,
    vector_search,
    whitening,
)
from payout_analytics.llm.batches import tokenizer_path
from payout_analytics.session import run_dir
from payout_analytics.sources.tables import read_table

# A third of the ids, by their checksum, is held out from training.
HELD_OUT_PARTS, HELD_OUT_PART = 3, 1


def held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_PARTS == HELD_OUT_PART, F.lit(False))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of windows of benchmark items, and which items."""
    return decontamination.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_extraction.main_texts(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    return toxicity.fit(documents, labels.filter(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that saw no held-out label."""
    documents = read_table(spark, folder, "documents")
    scores = toxicity.toxicity_scores(documents, toxicity_model(documents, read_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def chat_summaries(conversations: DataFrame) -> DataFrame:
    """Conversations as training tokens, summed up from what the tokens say when read back."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    return chat_format.conversation_summaries(chat_format.formatted_conversations(conversations, tokenizer), tokenizer)


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations as training tokens, summed up."""
    return chat_summaries(read_table(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model that saw no held-out label."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = quality.quality_scores(documents, quality.fit(documents, labels.filter(~held_out())))
    return scores.withColumn("held_out", held_out())


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the length limit."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed by source with small sources lifted, in random order."""
    documents = read_table(spark, folder, "documents")
    return source_mixing.mix_sources(documents, source_mixing.repetition_rates(documents))


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards and read each document's place, size and checksum back from them."""
    path = run_dir(spark, "token-shards")
    token_shards.write_shards(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return token_shards.shard_documents(token_shards.read_shards(spark, path))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in terms of the eight leading principal components."""
    return whitening.whitened_vectors(read_table(spark, folder, "embeddings"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents as SentencePiece ids, decode them again, and give the checksums of both."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = sentence_pieces.decode(sentence_pieces.encode(read_table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A digest, a proof and the common root for every document, each checked against the root."""
    return manifest.verified_documents(read_table(spark, folder, "documents"), F.col("text"))
