"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  It works on
all rows that the stage before it kept, stored and read again in between, so a
lost executor never repeats more than one stage.  All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import jaccard_join, packing, personal_data, quality_rules, substring_dedup
from encore.llm.word_encoder import tokenizer_file
from encore.session import scratch_path, ship_package
from encore.sources.tables import table_path


#: Bytes of a repeated passage.  Fifty words of running text take about 300, and hardly ever less than this.
PASSAGE = 250


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality_rules.passing(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents keeps the one with the least id."""
    ship_package(spark)
    return jaccard_join.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts every passage of ``PASSAGE`` bytes or more that also occurs elsewhere.

    Characters that a cut splits go too.  A document of nothing but such
    passages stays, with an empty text.  ``n_chars`` follows the new text.
    """
    ship_package(spark)
    return _with_text(substring_dedup.cut_texts(docs, PASSAGE), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind, such as ``<email>``."""
    ship_package(spark)
    return _with_text(personal_data.redact(docs), docs)


def fill_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens: a row for each piece, with its ids and place."""
    ship_package(spark)
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True))


def _with_text(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted again where there is one."""
    return found.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c)
                          for c in docs.columns))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("personal data", hide_personal_data),
    ("packing", fill_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` of a folder through all stages, each stored in the shared scratch folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stored = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
