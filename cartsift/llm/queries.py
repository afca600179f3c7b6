"""Predefined corpus queries. Each takes a session and a directory of ``<table>.parquet`` and reads a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.functions.frames import spread
from cartsift.llm.language import LanguageModel, identify_language, train_language_model
from cartsift.llm.licenses import scan_licenses
from cartsift.llm.mixing import MixPlan, round_robin_weights, plan_mix
from cartsift.llm.near_duplicates import near_duplicate_groups
from cartsift.llm.neighbours import nearest_neighbours
from cartsift.llm.packing import pack_documents
from cartsift.llm.repeats import find_repeats
from cartsift.llm.signatures import SimilarityConfig
from cartsift.llm.similar_vectors import similar_vector_groups
from cartsift.llm.token_counts import count_section_tokens, sections_from_lines
from cartsift.llm.tokenizing import tokenizer_file
from cartsift.sources.dataset import Dataset
from cartsift.sources.parquet import read_parquet


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words :func:`standard_mix` takes from each document, with its source's size and target."""
    return standard_mix(read_table(spark, data_dir, "documents")).report()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether it was held out of training."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_language(
        docs.select("doc_id", "text"), standard_language_model(docs)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in :func:`standard_packing`, with a checksum of its token ids."""
    return standard_packing(_read_documents(spark, data_dir)).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passages of 50 or more words, and its text with later occurrences removed."""
    return find_repeats(_read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the restriction level of the strictest one."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and near-duplicate group, at a cosine similarity of 0.95 or more."""
    return similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    ).neighbours


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's byte-level BPE tokens, broken down by title and paragraph."""
    rank_file = tokenizer_file("byte_bpe_50k.tiktoken")
    return count_section_tokens(
        _read_documents(spark, data_dir), sections_from_lines(F.col("text")), rank_file
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )


def standard_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on 75% of the documents, holding out the rest for evaluation."""
    return train_language_model(docs.filter(~_is_held_out()))


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return plan_mix(docs, round_robin_weights([5, 2, 1]), volume=1.5, max_epochs=2)


def standard_packing(docs: DataFrame) -> DataFrame:
    """Return document pieces packed into sequences of 2,048 word-level BPE tokens, with end-of-document id 1."""
    pieces = pack_documents(
        docs, tokenizer_file("word_bpe_49k.json"), end_id=1, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    layout_columns = ("doc_tokens", "sequence_id", "offset", "doc_position")
    return pieces.select("doc_id", "start", "length", checksum, *layout_columns, "ids")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset directory."""
    return read_parquet(spark, Dataset(spark, data_dir).path(name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
