"""The operators applied to whole stored tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqframe.llm.best_fit import packed_matrix
from aqframe.llm.bin_completion import packed_pieces
from aqframe.llm.license_notices import license_notices
from aqframe.llm.mixing import mix_sources
from aqframe.llm.ngram_join import similar_documents
from aqframe.llm.norm_buckets import best_documents
from aqframe.llm.pivot_search import greatest_products
from aqframe.llm.quality import RuleEnsemble, fit_rules, with_quality
from aqframe.llm.suffix_trees import without_repeated_passages
from aqframe.llm.tokens import tokenizer_path
from aqframe.llm.vector_codes import vector_codes
from aqframe.llm.vector_links import is_usable, similar_vectors
from aqframe.sources.tables import read_table

#: Tokenizer file and sequence length of the packing jobs.
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def run_token_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids with segment ends and positions."""
    docs = read_table(spark, tables_dir, "documents")
    return packed_matrix(docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS)


def run_sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    packed = packed_pieces(docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS)
    return packed.select(
        F.col("id").alias("doc_id"),
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of near copies each belongs to (three words, 90 %)."""
    found = similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)
    return found.withColumnRenamed("id", "doc_id")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document when sources weigh 5, 2, 1 in turn."""
    mixed = mix_sources(*documents_and_weights(read_table(spark, tables_dir, "documents")), share=1.5, max_epochs=2)
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)


def documents_and_weights(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with a weight per source: 5, 2, 1 and again, by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), (place - 1) % 3 + 1)
    return docs, docs.select("source").distinct().withColumn("weight", weight)


#: Documents are kept from this score on.
QUALITY_THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of fitting: every fifth by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_rules(docs: DataFrame, spark: SparkSession, tables_dir: str) -> RuleEnsemble:
    """Rules fitted on the labels that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_rules(docs, labels)


def run_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, quality_rules(docs, spark, tables_dir), keep=["doc_id"])
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their near copies: links, group, and whether the group keeps this one."""
    found = similar_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five greatest inner products of every fiftieth embedding, in whole 256ths, against all others."""
    vectors = read_table(spark, tables_dir, "embeddings").where(is_usable(F.col("embedding"), allow_zero=True))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = greatest_products(vectors.where("id % 50 = 0"), vectors, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def run_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 35-word runs that occur more than once, as a digest."""
    found = without_repeated_passages(read_table(spark, tables_dir, "documents"), window=35)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that score highest for the terms of each benchmark item."""
    found = best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)
    return found.withColumnRenamed("id", "doc_id")


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as codes of eight parts with 16 entries each, and the errors this makes."""
    return vector_codes(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
