"""Jobs for phrase mining, spelling correction, next-word prediction and summarization."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.learning.next_words import TrigramModel
from lexitally.operators import phrases, spelling, summaries
from lexitally.sources.tables import Tables
from lexitally.storage.scratch import new_scratch_path, store


def recurring_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find phrases of three or more tokens that occur in at least five documents.

    Phrases have no maximum length but cannot span lines. A phrase that only occurs inside the same
    longer phrase is excluded. Returns one row per ``phrase``, with its ``size`` in tokens,
    occurrence count ``cnt`` and document frequency ``docs``.
    """
    return phrases.find_recurring_phrases(Tables(spark, tables_dir).lines)


def spelling_corrections(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write each rare word's most likely correction, to show how misspellings affect the counts.

    Vocabulary words and words in at least five documents are assumed correct, and tokens with
    digits are ignored. Returns one row per remaining ``word``, with its ``cnt`` and the nearest
    ``correction`` within edit distance 2, plus ``distance``, ``correction_cnt`` and
    ``in_vocabulary``. The last four columns are null if there is no match.
    """
    tables = Tables(spark, tables_dir)
    return store(spelling.spelling_corrections(tables.lines, tables.vocabulary), output)


def next_word_suggestions(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a smoothed trigram model and suggest five next words for each frequent bigram.

    A bigram must be followed by a word at least five times. Returns one row per ``first_word``,
    ``second_word`` and ``rank``, with ``next_word``, the trigram's ``cnt`` and ``probability``.
    Writes these ``suggestions``, sorted by context, and the ``model`` under ``output``. Load the
    model with ``learning.next_words.TrigramModel``.
    """
    root = output or new_scratch_path(spark)
    sort_cols = ["first_word", "second_word", "rank"]
    model = TrigramModel.fit(Tables(spark, tables_dir).lines, f"{root}/model")
    # Materialize first: the sort samples its input, which would rank every context a second time.
    return store(store(model.suggestions()).orderBy(sort_cols), f"{root}/suggestions")


def document_summaries(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write an extractive summary of up to 50 tokens per document, selecting lines by coverage.

    Returns one row per ``doc`` and ``pick_no``, with the line's ``text`` and ``size``, its marginal
    ``gain`` in out-of-vocabulary word occurrences, and the share of those covered as ``coverage``.
    """
    tables = Tables(spark, tables_dir)
    return store(
        summaries.summarize(tables.read("corpus_lines"), tables.vocabulary), output
    )
