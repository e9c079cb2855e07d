"""Split documents into training and prediction sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lexitally.storage.scratch import store


def split_by_label(
    documents: DataFrame, catalog: DataFrame, label_column: str
) -> tuple[DataFrame, DataFrame]:
    """Join a catalog label onto a table with one row per document, and split it for training.

    Returns:
        The training set (labelled and not held out) and the remaining documents. The latter keep
        any label they have, so that predictions can be evaluated.
    """
    labelled = store(
        documents.join(catalog.select("doc", label_column, "held_out"), "doc", "left")
    )
    is_training = col(label_column).isNotNull() & ~col("held_out")
    return labelled.filter(is_training).drop("held_out"), labelled.filter(
        ~is_training
    ).drop("held_out")
