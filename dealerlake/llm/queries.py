"""Report queries that run each corpus operator on a full corpus table with the production settings.

Texts and token ids are summarized by their sizes and digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm import production
from dealerlake.llm.byte_pairs import encode_and_decode
from dealerlake.llm.corpus import read_table, text_or_empty
from dealerlake.llm.licenses import scan_licenses
from dealerlake.llm.repeats import find_repeats, deduplicated_bytes
from dealerlake.llm.sharding import assign_shards, shard_for_key
from dealerlake.llm.similarity_join import SimilarityJoin
from dealerlake.llm.spot_matching import group_by_signatures
from dealerlake.llm.toxicity import THRESHOLD, is_held_out, score_toxicity
from dealerlake.llm.vector_search import VectorIndex
from dealerlake.llm.vocabularies import get_tokenizer_path


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count increased by one."""
    manifest = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (
            F.octet_length(text_or_empty()).cast("bigint")
            + production.RECORD_HEADER_BYTES
        ).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(manifest, production.SHARDS, content="text_crc32")
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", production.SHARDS + 1)
    )


def spot_signature_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on spot signature similarity."""
    return group_by_signatures(read_table(spark, corpus_dir, "documents"))


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's license notices with their positions and coverage."""
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "license", "coverage", "notices"
    )


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes in long duplicate substrings, including first occurrences, and hash the remainder."""
    return find_repeats(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"),
        keep_first=False,
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(deduplicated_bytes(), 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches."""
    return SimilarityJoin(read_table(spark, corpus_dir, "documents")).classes()


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, using a model trained without held-out labels."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_toxicity(
        docs, production.train_toxicity_model(docs, corpus_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, and digests of its token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(production.BYTE_PAIR_RANKS)
    return encode_and_decode(
        read_table(spark, corpus_dir, "documents"), ranks_path
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the nearest neighbours of each query embedding by maximum inner product."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return VectorIndex(embeddings, production.NEIGHBOURS).search(
        embeddings.where(F.col("vec_id") % production.QUERY_ID_STEP == 0)
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return production.build_packing_manifest(read_table(spark, corpus_dir, "documents"))
