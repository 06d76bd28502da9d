"""From raw documents to packed training sequences, in four stages.

Documents of poor quality go, one document of each group of near copies stays, sources
are mixed to their target weights, and what the mix takes is packed into
sequences of token ids.  Every stage is a function of ``(spark, docs, tables_dir)``;
its result is stored and read again as the next one's documents, so a lost
executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqframe.llm.bin_completion import packed_pieces
from aqframe.llm.mixing import mix_sources, repeated
from aqframe.llm.ngram_join import similar_documents
from aqframe.llm.quality import with_quality
from aqframe.llm.queries import (
    PACKING_TOKENIZER,
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    documents_and_weights,
    quality_rules,
)
from aqframe.llm.storage import Workspace
from aqframe.llm.tokens import tokenizer_path
from aqframe.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text the fitted rules do not reject."""
    scored = with_quality(docs, quality_rules(docs, spark, tables_dir), into="quality_score")
    return scored.where(f"quality_score >= {QUALITY_THRESHOLD}").select(*docs.columns)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with a ``row_key`` of their own each.

    It is the ``doc_id`` where no other row has it.  Of all other rows, one per text stays, under a
    key made from that text; those without words cannot be compared, so all stay, without a key.
    """
    workspace = Workspace(spark, "row-keys")
    unclear = workspace.store(docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select(F.col("doc_id").alias("unclear")))
    keyed = docs.withColumn("row_key", F.col("doc_id").cast("bigint"))
    if unclear.isEmpty():
        return keyed
    same = F.col("doc_id").eqNullSafe(F.col("unclear"))
    others = docs.join(unclear, same, "left_semi")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # Keys from 2^62 on, so that of near copies a row with a plain id is the one that stays.
    key = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    texts = workspace.store(others.where(has_words).dropDuplicates(["text"]).withColumn("row_key", key))
    blank = others.where(~has_words).withColumn("row_key", F.lit(None).cast("bigint"))
    return keyed.join(unclear, same, "left_anti").unionByName(texts).unionByName(blank)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies (five words, 80 %), and all others."""
    rows = with_row_keys(spark, docs)
    found = similar_documents(rows, width=5, percent=80, id_col="row_key")
    copies = found.where("id != component_id").select(found["id"].alias("row_key"))
    return rows.join(copies, "row_key", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, 1.5 times all words and no source more than twice."""
    return repeated(mix_sources(*documents_and_weights(docs), share=1.5, max_epochs=2)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their place in the packed sequences."""
    return packed_pieces(docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, tables_dir))
    return docs
