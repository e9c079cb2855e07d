"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, regardless of their names. No stage truncates
long texts, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lexitally.llm import queries, simhash, suffix_dedup
from lexitally.llm.columns import unique_column_name, text_or_empty
from lexitally.llm.frames import limit_arrow_batch_size, stored
from lexitally.sources.tables import repartition_if_needed


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. All rows are kept if there are no trusted labels.

    The score depends only on the full text, with null treated as empty. Duplicate rows therefore
    get the same result, and null ids and extra columns have no effect. Empty input returns no rows.
    """
    model = queries.standard_quality_model(spark, docs, sf_dir)
    limit_arrow_batch_size(spark)
    return docs.filter(model.score(text_or_empty()) >= queries.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster.

    Null, empty and blank texts form one cluster, and long texts are fingerprinted in full.
    Duplicate rows are reduced to one, and null ids sort last. Extra columns pass through unchanged.
    Empty input returns no rows.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of over 50 words shared between documents, and recompute ``n_chars``.

    Among documents that consist mostly of shared text, the one with the smallest id retains it.
    Documents with no words left are dropped, as is the second of two duplicate rows of over 50
    words. Null, empty and shorter texts are unchanged, and long texts are searched in full. Extra
    columns pass through unchanged. Empty input returns no rows.
    """
    deduplicated = suffix_dedup.remove_shared_passages(docs, queries.MIN_PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length(text_or_empty()).cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to match the target source, language and topic weights.

    A null source, language or topic is a separate category. Texts are weighted by their full token
    count, and null or empty texts are sampled at their stratum's rate. Duplicate rows are kept or
    dropped together. Extra columns pass through unchanged, and of those only ``topic`` affects
    sampling. Empty input returns no rows.
    """
    temp_columns = [
        unique_column_name(docs, prefix)
        for prefix in ("topic", "n_tokens", "sampling_rate")
    ]
    return queries.standard_mix(docs, *temp_columns).drop(*temp_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and assign each chunk to a training sequence.

    A null or empty text produces one chunk containing only the end token, and a long text is split
    into as many chunks as needed. Duplicate rows and null ids are packed like any other row. Extra
    columns are ignored. Empty input returns no rows.
    """
    return queries.standard_packing(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output for the next to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, repartition_if_needed(docs), sf_dir))
    return docs
