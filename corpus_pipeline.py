"""Training corpus from raw documents: filter, drop near copies, mask, mix and pack.

Every stage takes ``(spark, docs, tables)`` and returns the documents that go on, in the columns of
``documents``; the last returns the packed pieces.  ``run`` stores the result of each stage, so a
lost executor costs a re-read and not the stages before.

Documents may have more columns, of any name; they pass through all stages but the last.  An empty
table, null and empty texts and repeated rows are handled as each operator states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_warehouse.llm.mixing import mix_sources, take_copies
from sensor_warehouse.llm.near_duplicates import near_duplicate_classes
from sensor_warehouse.llm.packing import packed_sequences
from sensor_warehouse.llm.personal_data import masked
from sensor_warehouse.llm.quality import judge_quality
from sensor_warehouse.llm.tables import stored
from sensor_warehouse.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.alias("docs").join(rejected.select("doc_id").alias("rejected"), F.col("docs.doc_id") == F.col("rejected.doc_id"), "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, judge_quality(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _without(docs, near_duplicate_classes(docs).where("doc_id <> component_id"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask personal data in the text."""
    return masked(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring sources to their target weights; a document taken twice appears twice."""
    return take_copies(docs, mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokenised documents into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_identifiers),
    ("source mixture", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
