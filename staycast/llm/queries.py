"""Queries that apply each corpus operator to a full table with production settings."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.columns import sanitize_text
from staycast.llm.jaccard_join import jaccard_join
from staycast.llm.language import fit_language_model, identify_languages
from staycast.llm.main_text import extract_main_text, fit_token_weights, label_by_markup
from staycast.llm.packing import pack_documents
from staycast.llm.pseudonyms import pseudonymize
from staycast.llm.quality import fit_quality_model, score_quality
from staycast.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    load_sentencepiece_model,
)
from staycast.llm.shingles import SimilarityRule
from staycast.llm.tables import read_corpus, resolve_tokenizer_path
from staycast.llm.token_counts import count_tokens, load_byte_bpe
from staycast.llm.top_k import quantize, top_k_inner_product

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
TOKEN_LIMIT = 512
SECRET_CONFIG_KEY = "spark.staycast.pseudonym.secret"


def _is_holdout(modulus: int, remainder: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret. If unset, warn and use a public trial key that is not secure."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is unset: anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return secret or "public trial key"


def sentence_piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests for auditing both steps."""
    model = load_sentencepiece_model(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    encoded = encode_pieces(read_corpus(spark, sf_dir, "documents"), model)
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates transitively at 85% Jaccard similarity of four-word shingles."""
    return jaccard_join(
        read_corpus(spark, sf_dir, "documents"), SimilarityRule(4, 85)
    ).classes()


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector id divisible by 50."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantize(F.col("embedding")))
    return top_k_inner_product(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every text with its PII replaced, along with the substituted pseudonyms."""
    pseudonymized = pseudonymize(
        read_corpus(spark, sf_dir, "documents"), get_pseudonym_secret(spark)
    )
    n_replaced = F.size("pseudonyms").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", n_replaced, "pseudonyms")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents for evaluation."""
    docs = read_corpus(spark, sf_dir, "documents").withColumn(
        "held_out", _is_holdout(3, 1)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_corpus(spark, sf_dir, "documents")
    held_out = _is_holdout(5, 0)
    model = fit_quality_model(
        docs, read_corpus(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = score_quality(docs, model, output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every web page's main text, using token weights trained on markup-derived labels."""
    pages = read_corpus(spark, sf_dir, "pages")
    texts = extract_main_text(pages, fit_token_weights(label_by_markup(pages)))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document's token count and how many of its characters fit in 512 tokens."""
    vocabulary = load_byte_bpe(
        resolve_tokenizer_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    )
    return count_tokens(
        read_corpus(spark, sf_dir, "documents"), vocabulary, TOKEN_LIMIT
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "fitting_chars",
    )


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Count tokens and pack documents into sequences, each with no duplicate source or text."""
    docs_with_counts = count_tokens(
        docs, load_byte_bpe(resolve_tokenizer_path(BYTE_VOCABULARY_FILE, tokenizer_dir))
    )
    return pack_documents(
        docs_with_counts.withColumn("cluster", F.xxhash64(sanitize_text("text")))
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document's tokens in 2,048-token training sequences."""
    return pack_texts(read_corpus(spark, sf_dir, "documents"), tokenizer_dir)
