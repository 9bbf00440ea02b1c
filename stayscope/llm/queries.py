"""Predefined corpus queries. Each takes a Spark session and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.decontamination import contamination_report
from stayscope.llm.jaccard import near_duplicate_groups
from stayscope.llm.language import identify_language, train_language_models
from stayscope.llm.main_text import BlockClassifier, extract_main_text
from stayscope.llm.packing import pack_documents
from stayscope.llm.scoring import score_documents
from stayscope.llm.shingles import SimilarityConfig
from stayscope.llm.token_store import TokenStore
from stayscope.llm.tokenizing import DocumentEncoder, tokenizer_file
from stayscope.llm.top_k import quantize, top_inner_products
from stayscope.llm.web_archive import WebArchive, with_full_payloads
from stayscope.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows in ``fold`` of ``n_folds``, assigned by CRC32 of ``doc_id``."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(4, 0.85)
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, and read every record back through the merged index."""
    archive = WebArchive.write(
        read_table(spark, folder, "pages"), new_scratch_path(spark, "warc")
    )
    return with_full_payloads(
        archive.records(), payload_bytes="bigint(length(payload))"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "index_order",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with models trained on four of five folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(0, 5)
    return identify_language(docs, train_language_models(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each piece's position and ids checksum."""
    encoder = DocumentEncoder(
        docs.sparkSession, tokenizer_file("byte_bpe_50k.json"), end_id=1
    )
    return pack_documents(docs, encoder, ids_crc32="crc32(ids)").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing_layout(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with language models trained on six of seven folds."""
    return score_documents(
        read_table(spark, folder, "documents"), held_out=in_fold(2, 7)
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    encoder = DocumentEncoder(spark, tokenizer_file("word_bpe_49k.json"), end_id=2)
    docs = read_table(spark, folder, "documents")
    store = TokenStore.write(docs, new_scratch_path(spark, "tokens"), encoder)
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return contamination_report(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_csv}, 256) AS items_sha256",
        "contaminated",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, BlockClassifier.fit(pages)).drop("html")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 matches by inner product for each embedding whose id is divisible by 20."""
    vectors = quantize(read_table(spark, folder, "embeddings"), scale=64)
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)
