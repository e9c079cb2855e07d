"""Jobs that run each operator on a directory of tables with the standard recipe's settings.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``text``) and ``embeddings`` (``vec_id``, ``embedding``),
each stored as ``<name>.parquet``. Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from lexitally.llm import (
    fill_in_middle,
    importance,
    mixing,
    packing,
    pivot_search,
    quality_rules,
    simhash,
    suffix_dedup,
    token_counts,
    token_files,
    topics,
    toxicity,
)
from lexitally.llm.columns import unique_column_name, text_or_empty
from lexitally.llm.frames import stored
from lexitally.llm.quality_classifier import QualityModel, fit_quality_model
from lexitally.llm.tokenizing import tokenizer_path
from lexitally.sources.tables import repartition_if_needed
from lexitally.storage.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 0
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
SEQUENCE_TOKENS = 2048
MIN_QUALITY = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_REPEAT_BYTES, MIN_PASSAGE_WORDS = 400, 51
FOLDS, HELD_OUT_FOLD = 5, 0
RESAMPLING_FEATURES = importance.Features(1, 1, 10_000)
RESAMPLING_SEED = 2024

# The standard mixture weights sources in three tiers and downweights English relative to a web
# crawl. Topics are smoothed halfway to uniform per language. The budget leaves room to avoid repeats.
SOURCE_WEIGHTS = {f"src{number}": (7, 5, 3)[number % 3] for number in range(20)}
LANGUAGE_WEIGHTS = {"en": 50, "de": 19, "fr": 19, "es": 12}
TOPICS, TOPIC_EXPONENT, MIX_BUDGET = 8, 0.5, 0.4


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for every 50th embedding."""
    vector = pivot_search.quantize(col("embedding"), 256).alias("vector")
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", vector)
    return pivot_search.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those longer than a training sequence."""
    documents = _documents(spark, tables_dir)
    counts = token_counts.count_tokens(documents, tokenizer_path(WORD_TOKENIZER))
    over_limit = (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the :func:`standard_mix` sample with each row's stratum, token count and sampling rate."""
    added_cols = "topic", "n_tokens", "sampling_rate"
    sampled = standard_mix(_documents(spark, tables_dir), *added_cols)
    return sampled.select("doc_id", "source", "lang", *added_cols)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated cutoffs."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = stored(quality_rules.add_quality_metrics(documents).drop("text"))
    language = col("lang")
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics_df, read_table(spark, tables_dir, "labels"), language
    )
    evaluated = quality_rules.apply_cutoffs(metrics_df, cutoffs, language)
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *quality_rules.METRIC_COLUMNS, "base_failed", "kept", failed_rules
    )


def token_file_index(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write all token ids to compressed files, then read them back into a per-document index."""
    output = output or new_scratch_path(spark)
    documents = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(
        documents, output, tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID
    )
    written = token_files.read_token_files(spark, output)
    return written.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    documents = _documents(spark, tables_dir)
    groups = simhash.near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's duplicate substring statistics and a hash of the remaining text.

    Fifty words are often under 400 bytes, so the last three columns use a word-based threshold:
    ``shares_passage`` flags a passage of over 50 words shared with another document, ``n_shared_words``
    counts the words in such passages, and ``n_copied_words`` those also in an earlier document.
    """
    corpus = suffix_dedup.IndexedCorpus(
        _documents(spark, tables_dir).select("doc_id", "text")
    )
    repeats = corpus.repeats(MIN_REPEAT_BYTES)
    text = text_or_empty()
    passages, copied = corpus.shared_passages(MIN_PASSAGE_WORDS)
    return corpus.with_spans(
        {"repeats": repeats, "passages": passages, "copied": copied}
    ).select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        suffix_dedup.covered(col("repeats")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(suffix_dedup.bytes_outside_repeats(text, col("repeats")), 256).alias(
            "kept_sha256"
        ),
        (size("passages") > 0).alias("shares_passage"),
        suffix_dedup.covered(col("passages")).alias("n_shared_words"),
        suffix_dedup.covered(col("copied")).alias("n_copied_words"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score document quality with a model trained without the held-out labels."""
    documents = _documents(spark, tables_dir)
    score = standard_quality_model(spark, documents, tables_dir).score(text_or_empty())
    return _select_predictions(
        documents.select("doc_id", score.alias("score")), MIN_QUALITY
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score document toxicity. ``predicted`` uses a 0.5 threshold, ``flagged`` a per-language one."""
    documents = _documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels")
    labels = labels.filter(_fold() != HELD_OUT_FOLD)
    language = col("lang")
    sample = toxicity.TrainingSample(documents, labels)
    columns = ("doc_id", "lang", "score")
    out_of_fold_scores = toxicity.score_out_of_fold(documents, labels, sample)
    thresholds = toxicity.calibrate_thresholds(out_of_fold_scores, labels, language)
    scored = stored(toxicity.score_toxicity(documents, sample.train()).select(*columns))
    flagged = toxicity.flag_toxic(scored, thresholds, language)
    return _select_predictions(
        flagged, toxicity.DEFAULT_THRESHOLD, "threshold", "flagged", "calibrated"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return standard_packing(_documents(spark, tables_dir))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, splits, and output and round-trip hashes."""
    transformed = fill_in_middle.fill_in_middle(
        _documents(spark, tables_dir), round_trip=True
    )
    digests = [
        sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")
    ]
    n_units = col("n_units").alias("n")
    return transformed.select(
        "doc_id", n_units, "form", "prefix_chars", "middle_chars", *digests
    )


def importance_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score documents by unigram similarity to the benchmark, and rank the resampled 10%."""
    documents = _documents(spark, tables_dir)
    target = read_table(spark, tables_dir, "benchmark")
    features = RESAMPLING_FEATURES
    seed = RESAMPLING_SEED
    return importance.rank_by_importance(documents, target, features, seed=seed)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table with all its columns."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def standard_quality_model(
    spark: SparkSession, documents: DataFrame, tables_dir: str
) -> QualityModel:
    """Fit the quality model with documents labelled good outside the held-out fold as positives."""
    labels = read_table(spark, tables_dir, "labels")
    positive_labels = labels.filter((_fold() != HELD_OUT_FOLD) & (col("quality") == 1))
    return fit_quality_model(documents, positive_labels)


def standard_mix(
    documents: DataFrame, topic: str, n_tokens: str, rate: str
) -> DataFrame:
    """Sample the standard mixture, adding topic, token count and sampling rate under the given names.

    An existing ``topic`` column is used if present; otherwise topics come from clustering the texts.
    Sources and languages not listed in the recipe, including null, keep their original proportions.
    """
    embedding_col = unique_column_name(documents, "sketch")
    token_count = token_counts.token_count_column(
        documents.sparkSession, tokenizer_path(WORD_TOKENIZER)
    )
    if "topic" in documents.columns:
        enriched = stored(
            documents.withColumns({topic: col("topic"), n_tokens: token_count})
        )
    else:
        added_cols = {
            embedding_col: topics.embed_text(col("text")),
            n_tokens: token_count,
        }
        enriched = stored(documents.withColumns(added_cols))
        enriched = enriched.withColumn(
            topic, topics.cluster_topics(enriched, col(embedding_col), TOPICS)
        )
    target_marginals = [
        (col("lang"), mixing.SubsetWeights(LANGUAGE_WEIGHTS)),
        (col(topic), mixing.ConditionalTemperature(0, TOPIC_EXPONENT)),
        (col("source"), mixing.SubsetWeights(SOURCE_WEIGHTS)),
    ]
    sampled = mixing.mix(
        enriched, target_marginals, col(n_tokens), budget=MIX_BUDGET, rate_column=rate
    )
    return sampled.drop(embedding_col)


def standard_packing(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences, replacing each chunk's token ids with a checksum."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        documents, tokenizer, WORD_END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, tables_dir, "documents"))


def _fold() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    held_out = coalesce(_fold() == HELD_OUT_FOLD, lit(False)).alias("held_out")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, *extra_cols)
