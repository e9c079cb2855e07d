"""Genre classification with multinomial naive Bayes over all words in a document.

The number of distinct words grows with the corpus, so the model is a table that is joined with the
counts. An MLlib model would have to fit in a single machine's memory.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    log,
    log1p,
    max_by,
    struct,
)

from lexitally.operators.joins import broadcast_if_small
from lexitally.operators.vectors import with_document_columns, with_word_columns
from lexitally.storage.scratch import store


@dataclass(frozen=True)
class GenreModel:
    """A trained genre classifier, stored as two tables.

    Attributes:
        genres: One row per ``genre``, with its ``log_prior`` and the log of its smoothed token
            count as ``log_size``.
        words: One row per observed ``word`` and ``genre`` pair, with the log of its smoothed count
            as ``evidence``, and the word's document frequency in the training set as ``docs``.
    """

    genres: DataFrame
    words: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame, training: DataFrame, path: str) -> Self:
        """Fit the model on the training documents' word counts and save it to ``path``.

        Args:
            training: Materialized table of ``doc``, ``genre``, ``tokens`` and ``distinct_words``.
        """
        genre_totals = training.groupBy("genre").agg(
            count("*").alias("docs"), F.sum("tokens").alias("tokens")
        )
        word_genre_stats = store(
            with_document_columns(counts, training)
            .groupBy("word", "genre")
            .agg(log1p(F.sum("cnt")).alias("evidence"), count("*").alias("docs"))
        )
        doc_frequencies = store(
            word_genre_stats.groupBy("word").agg(F.sum("docs").alias("docs"))
        )
        words = store(
            word_genre_stats.drop("docs").join(doc_frequencies, "word"), f"{path}/words"
        )
        genres = genre_totals.select(
            "genre",
            log(col("docs") / training.agg(count("*")).scalar()).alias("log_prior"),
            log(col("tokens") + doc_frequencies.count()).alias("log_size"),
        )
        return cls(store(genres, f"{path}/genres"), words)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/genres"), spark.read.parquet(f"{path}/words")
        )

    def predict(self, counts: DataFrame, documents: DataFrame) -> DataFrame:
        """Add ``predicted_genre`` to materialized documents. An untrained model returns no rows.

        Words unseen in training are ignored. A document with no known words gets the most frequent
        genre.
        """
        if self.genres.isEmpty():
            return documents.withColumn(
                "predicted_genre", lit(None).cast("string")
            ).limit(0)

        filtered_counts = with_document_columns(counts, documents).select(
            counts.columns
        )
        # Add a null-genre row per word so the same join also counts each document's known tokens.
        null_genre_rows = self.words.select(
            "word", "docs", lit(1.0).alias("evidence")
        ).distinct()
        model = store(self.words.unionByName(null_genre_rows, allowMissingColumns=True))
        evidence = store(
            with_word_columns(filtered_counts, model)
            .groupBy("doc", "genre")
            .agg(F.sum(col("cnt") * col("evidence")).alias("evidence"))
        )
        known_tokens = evidence.filter(col("genre").isNull()).selectExpr(
            "doc", "evidence AS known"
        )
        matched = evidence.join(known_tokens, "doc").join(
            broadcast_if_small(self.genres), "genre"
        )
        # A genre with no matching words can still score highest, given its prior and small size.
        all_genres = self.genres.agg(
            collect_list(struct(*self.genres.columns))
        ).scalar()
        baseline = documents.join(known_tokens, "doc", "left").withColumn(
            "all", all_genres
        )
        candidates = matched.unionByName(
            baseline.select("doc", "known", inline("all")), allowMissingColumns=True
        )
        score = expr("log_prior + zeroifnull(evidence) - zeroifnull(known) * log_size")
        predicted_genre = max_by("genre", struct(score, "genre")).alias(
            "predicted_genre"
        )
        return documents.join(candidates.groupBy("doc").agg(predicted_genre), "doc")


def genre_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count the labelled ``docs`` for each pair of true and predicted genre."""
    labelled = predictions.filter(col("genre").isNotNull())
    return labelled.groupBy("genre", "predicted_genre").agg(count("*").alias("docs"))
