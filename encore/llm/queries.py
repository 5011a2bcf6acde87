"""The operators of this package on the tables of a folder, with their usual settings.

Each query takes ``(spark, folder)``, covers its whole table and returns a
short digest of each document or vector, such as counts and checksums, drawn
from what the operator itself returns.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    importance, jaccard_join, merge_dropout, merkle, packing, page_wrappers, personal_data, quality_rules, secret_scan, spans,
    spelling, substring_dedup, token_files, vector_search,
)
from encore.llm.word_encoder import tokenizer_file
from encore.session import scratch_path, ship_package
from encore.sources import tables


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, for operators that run Python functions on executors."""
    ship_package(spark)
    return tables.read_table(spark, folder, name)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    judged = docs.select("doc_id", quality_rules.judge(F.col("text")).alias("j"))
    return judged.select("doc_id", "j.measures.*", "j.base_failed", "j.kept")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few sequences of 1024 tokens as possible, a row for each piece."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to binary files and describes each document from them."""
    files = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), files, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, files)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, by integer inner product."""
    vectors = vector_search.integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 5-word runs, Jaccard similarity of 0.8 or more."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"), size=5, percent=80)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 400 or more that also occur elsewhere."""
    found = substring_dedup.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=400)
    return found.select("doc_id", "result.n_bytes", "result.n_removed", "result.n_spans",
                        F.sha2("result.kept", 256).alias("kept_sha256"))


def _described(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    own = F.col("spans")
    return found.select("doc_id", *(spans.count_of(own, k).alias(f"n_{k}") for k in kinds),
                        spans.base_digest(own).alias("base_sha256"), spans.joined(own).alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, by pattern and by learned format."""
    return _described(secret_scan.find_secrets(read_table(spark, folder, "documents")), secret_scan.KINDS)


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, by pattern and by learned context."""
    return _described(personal_data.find_personal_data(read_table(spark, folder, "documents")), personal_data.KINDS)


def varied_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document with one merge in ten skipped, and whether they decode to its text."""
    return merge_dropout.segment(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's weight as good text, and whether resampling keeps it.

    As many documents are kept as the labels say are good.
    """
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    good = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    return importance.resample(docs, labels.filter("quality = 1"), share=good or 0.0)


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = page_wrappers.extract_articles(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def checked_documents(docs: DataFrame, received: dict[str, str]) -> DataFrame:
    """The place of each document in a Merkle tree, and whether what was received of it fits there.

    ``received`` names, for each column that may have changed on its way, the column with the value that arrived.
    """
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    arrived = merkle.leaf(*(F.col(received.get(c, c)) for c in columns))
    same = [F.col(c).cast("string").eqNullSafe(F.col(r).cast("string")) for c, r in received.items()]
    own = docs.withColumn("_same", reduce(and_, same, F.lit(True)))
    leaves = own.select("doc_id", "lang", merkle.leaf(*map(F.col, columns)).alias("leaf"),
                        F.when(~F.col("_same"), arrived).alias("arrived"))
    found = merkle.prove(leaves, group="lang", key="doc_id")
    folded = merkle.fold(F.coalesce("arrived", "leaf"), F.col("path"))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("path")).alias("proof_sha256"),
                        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each word of ``docs`` with the more frequent word that it seems to be a misspelling of."""
    return spelling.group_variants(spelling.count_words(docs))
