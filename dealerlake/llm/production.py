"""Production settings for corpus preparation, and steps shared by the reports and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.corpus import read_table, stored, write_table
from dealerlake.llm.noisy_or import NoisyOrModel
from dealerlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from dealerlake.llm.toxicity import is_held_out, train_toxicity
from dealerlake.llm.vocabularies import get_tokenizer_path

SHARDS = 24
RECORD_HEADER_BYTES = 8

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

NEIGHBOURS = 20
QUERY_ID_STEP = 20


def train_toxicity_model(docs: DataFrame, corpus_dir: str) -> NoisyOrModel:
    """Train the toxicity model on ``docs`` using the labels in ``corpus_dir``, excluding the held-out fold."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, corpus_dir, "labels").where(~is_held_out())
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, with each piece's token ids replaced by a checksum."""
    return _pack_training_pieces(_pieces(docs).drop("ids"))


def write_training_data(docs: DataFrame, output_dir: str) -> None:
    """Write the ``documents``, ``pieces`` (packing manifest) and ``sequences`` (packed token ids) tables."""
    packed = stored(_pack_training_pieces(_pieces(docs)))
    write_table(docs, output_dir, "documents")
    write_table(packed.drop("ids"), output_dir, "pieces")
    write_table(assemble_sequences(packed), output_dir, "sequences")


def _pieces(docs: DataFrame) -> DataFrame:
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _pack_training_pieces(pieces: DataFrame) -> DataFrame:
    return pack_pieces(
        pieces, SEQUENCE_TOKENS, identity=("doc_id", "piece", "ids_crc32")
    )
