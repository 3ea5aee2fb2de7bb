"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are checkpointed as Parquet in shared storage, so losing an executor recomputes at most
one stage. Every stage except the last returns exactly the columns of ``documents``.
All stages return empty output for empty input, and never truncate text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.jaccard_join import jaccard_join
from staycast.llm.language import LETTER_PATTERN, fit_language_model, identify_languages
from staycast.llm.pseudonyms import pseudonymize
from staycast.llm.quality import fit_quality_model, score_quality
from staycast.llm.queries import MIN_QUALITY, pack_texts, get_pseudonym_secret
from staycast.llm.tables import read_corpus
from staycast.scratch import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SHARE = 0.4


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least 0.3 on a quality classifier trained on ``labels``.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together.
    If there are no labels to train on, all documents are kept.
    """
    model = fit_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    scored_df = score_quality(docs, model)
    return scored_df.filter(F.col("quality_score") >= MIN_QUALITY).select(COLUMNS)


def drop_unknown_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which one of the corpus languages has a share of at least 0.4.

    Null texts and texts without letters are dropped. Duplicate rows are kept or dropped together.
    A missing ``lang`` is filled with the prediction. If no document has a ``lang`` to train on,
    every text that contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN)).select(COLUMNS)
    identified_df = identify_languages(docs, model).filter(
        F.col("lang_score") >= MIN_LANGUAGE_SHARE
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Duplicate rows are
    reduced to one. Null texts and texts without words are never clustered and are all kept.
    """
    return jaccard_join(docs.select(COLUMNS)).representatives()


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    pseudonymized_df = pseudonymize(docs, get_pseudonym_secret(spark))
    n_chars = F.when(F.size("pseudonyms") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized_df.withColumn("n_chars", n_chars).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null text produces one empty chunk."""
    return pack_texts(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("language_id", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the retained documents' sequence assignments."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
