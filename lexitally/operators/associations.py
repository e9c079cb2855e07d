"""Word association metrics: collocations, correlations, genre keyness and folder similarity."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    log,
    log2,
    octet_length,
    size,
    sqrt,
    struct,
    when,
)

from lexitally.functions.literals import array_literal
from lexitally.functions.text import adjacent_pairs, tokens
from lexitally.operators import counting
from lexitally.operators.document_statistics import (
    summarize_rates,
    explode_rate_vectors,
)
from lexitally.operators.joins import MAX_HOT_KEYS, fits_broadcast, salted_join
from lexitally.operators.matrices import compute_column_products
from lexitally.operators.ordering import rounded_desc, add_row_numbers, top_n_per_group
from lexitally.operators.vectors import build_rate_vectors, with_document_columns
from lexitally.session import forced_settings, parallel_tasks, get_shuffle_partitions
from lexitally.storage.scratch import checkpoint, store
from lexitally.vocabulary import Vocabulary

PAIR_COLUMNS = ["first_word", "second_word"]
TEXT_BYTES_PER_TASK = 2 << 20


def word_pairs(lines: DataFrame) -> DataFrame:
    """Return one row per bigram within a line: ``doc``, ``first_word``, ``second_word``."""
    tokenized = lines.select("doc", tokens("text").alias("words"))
    return tokenized.select("doc", inline(adjacent_pairs("words")))


def find_collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return frequent bigrams with their pointwise mutual information (``pmi``) in bits."""
    pairs = _count_pairs(lines)
    is_frequent = col("cnt") >= min_count
    scored = pairs.filter(is_frequent)
    for word_col in PAIR_COLUMNS:
        marginals = pairs.groupBy(word_col).agg(
            F.sum("cnt").alias(f"{word_col}_cnt"),
            count_if(is_frequent).alias("partners"),
        )
        marginals = store(marginals.filter(col("partners") > 0))
        scored = salted_join(
            scored,
            marginals,
            [word_col],
            fact_rows="partners",
            spread_by=struct(*PAIR_COLUMNS),
        ).drop("partners")
    total_pairs = pairs.agg(F.sum("cnt")).scalar()
    marginal_product = col("first_word_cnt").cast("double") * col("second_word_cnt")
    pmi = log2(col("cnt").cast("double") * total_pairs / marginal_product)
    return scored.select(*PAIR_COLUMNS, "cnt", "docs", pmi.alias("pmi"))


def count_words_by_label(
    lines: DataFrame, catalog: DataFrame, label_col: str
) -> DataFrame:
    """Count token occurrences for each value of the catalog column ``label_col``.

    A small catalog is broadcast and joined to the lines. A large one is joined to per-document
    counts, so the lines of a huge document, including duplicates, are aggregated before the join.
    """
    labels = catalog.filter(col(label_col).isNotNull()).select("doc", label_col)
    if fits_broadcast(labels):
        return counting.count_words(lines.join(broadcast(labels), "doc"), [label_col])
    counts = store(counting.count_words(lines))
    documents = store(counting.document_totals(counts).join(labels, "doc"))
    labelled = with_document_columns(counts, documents)
    return labelled.groupBy(label_col, "word").agg(F.sum("cnt").alias("cnt"))


def compute_genre_keyness(
    lines: DataFrame, catalog: DataFrame, limit: int = 50
) -> DataFrame:
    """Rank each genre's most overrepresented words by log-likelihood (Rayson and Garside, 2000)."""
    counts = store(count_words_by_label(lines, catalog, "genre"))
    sizes = checkpoint(
        counts.groupBy("genre").agg(
            F.sum("cnt").alias("size"), count("*").alias("words")
        )
    )
    sizes = sizes.withColumn(
        "other_size", sizes.agg(F.sum("size")).scalar() - col("size")
    )
    other_count = F.sum("cnt").over(Window.partitionBy("word")) - col("cnt")
    contingency = salted_join(
        counts.withColumn("other_cnt", other_count),
        sizes,
        ["genre"],
        fact_rows="words",
        spread_by="word",
    )

    # The product of two token counts can overflow a bigint.
    decimal_type = "decimal(19, 0)"
    overrepresented = contingency.filter(
        col("cnt").cast(decimal_type) * col("other_size").cast(decimal_type)
        > col("other_cnt").cast(decimal_type) * col("size").cast(decimal_type)
    )
    rate = (col("cnt") + col("other_cnt")) / (col("size") + col("other_size"))

    def log_likelihood_term(count_col: str, size_col: str) -> Column:
        observed = col(count_col)
        return when(
            observed > 0, observed * log(observed / (col(size_col) * rate))
        ).otherwise(0)

    keyness = 2 * (
        log_likelihood_term("cnt", "size")
        + log_likelihood_term("other_cnt", "other_size")
    )
    scored = overrepresented.withColumn("keyness", keyness)
    top_words = top_n_per_group(
        scored, ["genre"], [rounded_desc("keyness", 4), "word"], limit
    )
    return top_words.select("genre", "rank", "word", "cnt", "other_cnt", "keyness")


def compute_word_correlations(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute document co-occurrence and rate correlation for each pair of vocabulary words."""
    vectors = checkpoint(build_rate_vectors(lines, vocabulary))
    vocab_size = len(vocabulary.words)
    matrix_rows = vectors.select(
        array_literal(range(vocab_size), "int").alias("indices"),
        col("rates").alias("values"),
    )
    rate_stats = summarize_rates(explode_rate_vectors(vectors, vocabulary))
    pairs = _join_pair_metadata(
        compute_column_products(matrix_rows, vocab_size), rate_stats
    )
    n_docs = col("first.docs")
    centred_dot = col("dot") - n_docs * col("first.mean") * col("second.mean")
    correlation = centred_dot / (
        (n_docs - 1) * col("first.spread") * col("second.spread")
    )
    words = [vocabulary.as_array()[col(index_col)] for index_col in ("a", "b")]
    return pairs.select(
        least(*words).alias("word_a"),
        greatest(*words).alias("word_b"),
        col("both").alias("both_docs"),
        correlation.alias("correlation"),
    )


def compute_folder_similarity(lines: DataFrame) -> DataFrame:
    """Compute the shared word count and the Jaccard and cosine similarity of each folder pair."""
    counts = store(counting.count_words(lines, ["folder"]))
    folder_stats = counts.groupBy("folder").agg(
        count("*").alias("words"), sqrt(F.sum(F.pow("cnt", 2))).alias("norm")
    )
    folders = add_row_numbers(folder_stats, ["folder"], "pos").withColumn(
        "pos", col("pos") - 1
    )
    entries = collect_list(struct("pos", col("cnt").cast("double").alias("cnt")))
    shared_words = (
        salted_join(counts, folders, ["folder"], fact_rows="words", spread_by="word")
        .groupBy("word")
        .agg(
            entries.getField("pos").alias("indices"),
            entries.getField("cnt").alias("values"),
        )
        .filter(size("indices") > 1)
    )
    union_size = col("first.words") + col("second.words") - col("both")
    return _join_pair_metadata(
        compute_column_products(shared_words, folders.count()), folders
    ).select(
        col("first.folder").alias("folder_a"),
        col("second.folder").alias("folder_b"),
        col("both").alias("shared_words"),
        (col("both") / union_size).alias("jaccard"),
        (col("dot") / (col("first.norm") * col("second.norm"))).alias("cosine"),
    )


def _count_pairs(lines: DataFrame) -> DataFrame:
    """Materialize each bigram's occurrence count (``cnt``) and document frequency (``docs``).

    Few bigrams repeat within a document, so per-document counts are many times larger than the
    text. Large inputs are therefore repartitioned by document, at ``TEXT_BYTES_PER_TASK`` per task,
    so these counts are never shuffled. Oversized documents are counted without repartitioning.
    """

    def count_by_document(df: DataFrame) -> DataFrame:
        return word_pairs(df).groupBy("doc", *PAIR_COLUMNS).count()

    spark = lines.sparkSession
    sizes = store(lines.groupBy("doc").agg(F.sum(octet_length("text")).alias("size")))
    n_tasks = math.ceil(
        (sizes.agg(F.sum("size")).first()[0] or 0) / TEXT_BYTES_PER_TASK
    )
    if n_tasks > parallel_tasks(spark):
        large_docs = sizes.filter(col("size") > TEXT_BYTES_PER_TASK // 4)
        large_docs = large_docs.orderBy(desc("size"), "doc").limit(MAX_HOT_KEYS)
        large_docs = broadcast(large_docs.select(col("doc").alias("large_doc")))
        join_cond = col("doc").eqNullSafe(col("large_doc"))
        repartitioned = lines.join(large_docs, join_cond, "left_anti").repartition(
            n_tasks, "doc"
        )
        counts = count_by_document(repartitioned).union(
            count_by_document(lines.join(large_docs, join_cond, "left_semi"))
        )
    else:
        counts = count_by_document(lines)
    pairs = counts.groupBy(PAIR_COLUMNS).agg(
        F.sum("count").alias("cnt"), count("*").alias("docs")
    )

    # repartition() would bypass the map-side aggregation that prevents skew from frequent bigrams.
    n_partitions = max(n_tasks, get_shuffle_partitions(spark))
    with forced_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        return store(pairs)


def _join_pair_metadata(products: DataFrame, columns: DataFrame) -> DataFrame:
    """Join the rows whose ``pos`` matches ``a`` and ``b`` as structs ``first`` and ``second``."""
    for join_key, struct_name in (("a", "first"), ("b", "second")):
        metadata = columns.select(
            col("pos").alias(join_key), struct("*").alias(struct_name)
        )
        products = products.join(metadata, join_key, "left")
    return products
