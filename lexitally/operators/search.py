"""TF-IDF keyword extraction, inverted indexing and BM25 search."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    log,
    log1p,
    sort_array,
    struct,
)

from lexitally.operators import counting
from lexitally.operators.joins import fixed_salt_join
from lexitally.operators.ordering import rounded_desc, add_row_numbers, top_n_per_group
from lexitally.operators.vectors import with_word_columns
from lexitally.storage.scratch import store
from lexitally.vocabulary import Vocabulary

# Standard BM25 parameters: term-frequency saturation and length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def tf_idf_keywords(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return each document's top words by TF-IDF (count times log inverse document frequency)."""
    counts = store(counting.count_words(lines))
    num_docs = counts.agg(count_distinct("doc")).scalar()
    word_stats = counting.word_totals(counts).withColumn(
        "rarity", log(num_docs / col("docs"))
    )
    num_partitions = counting.estimate_num_partitions(counts, counting.COUNTS_PER_TASK)
    weighted = with_word_columns(
        counts, store(word_stats.drop("total")), num_partitions
    ).withColumn("weight", col("cnt") * col("rarity"))
    top_words = top_n_per_group(
        weighted, ["doc"], [rounded_desc("weight", 6), "word"], limit
    )
    return top_words.select("doc", "rank", "word", "cnt", "docs", "weight")


def inverted_index(lines: DataFrame, block_size: int = 1000) -> DataFrame:
    """Build each word's posting list of sorted ``docs`` and their ``counts``, in bounded blocks.

    The result is sorted by word across partitions. Once it is written, Parquet statistics let a
    lookup skip all pages except those containing the requested word.
    """
    postings = add_row_numbers(
        counting.count_words(lines), ["doc"], "place", within=["word"]
    )
    block_no = call_function("div", col("place") - 1, lit(block_size)).cast("int")
    entries = sort_array(collect_list(struct("doc", "cnt")))
    return (
        postings.withColumn("block_no", block_no)
        .repartitionByRange("word", "block_no")
        .groupBy("word", "block_no")
        .agg(
            entries.getField("doc").alias("docs"),
            entries.getField("cnt").alias("counts"),
        )
        .sortWithinPartitions("word", "block_no")
    )


def get_postings(index: DataFrame, word: str) -> DataFrame:
    """Look up a word in an inverted index and return its postings as ``doc`` and ``cnt``."""
    postings = arrays_zip(col("docs").alias("doc"), col("counts").alias("cnt"))
    return index.filter(col("word") == word).select(inline(postings))


def ranked_search(lines: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top documents for each query by BM25. Postings are kept only for query terms."""
    query_terms = store(counting.tokenize(queries, ["search_id"]).distinct())
    query_vocabulary = Vocabulary(query_terms.select("word").distinct())
    doc_length = F.sum("cnt").over(Window.partitionBy("doc"))
    counts = store(
        counting.count_hits_with_oov(lines, query_vocabulary)
        .filter(col("cnt") > 0)
        .withColumn("length", doc_length)
    )
    num_docs, num_tokens = counts.agg(count_distinct("doc"), F.sum("cnt")).first()
    avg_doc_length = num_tokens / num_docs if num_docs else 1.0

    postings = counts.filter(col("word").isNotNull())
    idf = log1p((num_docs - col("docs") + 0.5) / (col("docs") + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / avg_doc_length)
    term_score = idf * (BM25_K1 + 1) * col("cnt") / (col("cnt") + length_norm)
    scores = (
        fixed_salt_join(
            query_vocabulary.attach(postings, counting.word_totals(postings)),
            query_terms,
            "word",
        )
        .groupBy("search_id", "doc")
        .agg(F.sum(term_score).alias("score"))
    )
    top_docs = top_n_per_group(
        scores, ["search_id"], [rounded_desc("score", 6), "doc"], limit
    )
    return top_docs.select("search_id", "rank", "doc", "score")
