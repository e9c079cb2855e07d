"""Authorship attribution based on how often documents use the vocabulary's common words."""

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    sort_array,
    struct,
)

from lexitally.functions.literals import array_literal
from lexitally.operators.document_statistics import (
    summarize_rates,
    explode_rate_vectors,
)
from lexitally.operators.matrices import to_matrix
from lexitally.operators.ordering import top_n_per_group
from lexitally.storage.scratch import checkpoint
from lexitally.vocabulary import Vocabulary

DOCUMENTS_PER_BLOCK = 4096
PROFILES_PER_BLOCK = 1024
_DELTA_DECIMALS = 9
_ATTRIBUTIONS_SCHEMA = "doc string, author_id bigint, delta double"


def fit_author_model(training: DataFrame) -> PipelineModel:
    """Fit a multinomial naive Bayes model that predicts ``author_id`` from dense ``counts``."""
    indexer = StringIndexer(
        inputCol="author_id", outputCol="label", stringOrderType="alphabetAsc"
    )
    features = training.select("author_id", array_to_vector("counts").alias("features"))
    return Pipeline(stages=[indexer, NaiveBayes(smoothing=1.0)]).fit(features)


def predict_authors(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Replace ``counts`` with ``predicted_author_id`` and its probability as ``confidence``."""
    indexer, classifier = model.stages
    author_ids = array_literal(map(int, indexer.labelsArray[0]), "bigint")
    return classifier.transform(
        documents.withColumn("features", array_to_vector("counts"))
    ).select(
        *documents.drop("counts").columns,
        author_ids[col("prediction").cast("int")].alias("predicted_author_id"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def author_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of ``labelled`` predictions and their ``accuracy``."""
    is_correct = (col("author_id") == col("predicted_author_id")).cast("double")
    return predictions.agg(
        count(is_correct).alias("labelled"), avg(is_correct).alias("accuracy")
    )


def attribute_by_delta(
    known: DataFrame, unknown: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each unknown document's nearest author by Delta (Burrows, 2002), with that Delta.

    Delta is the mean absolute difference between the document's ``rates`` and the author's mean
    rates, in standard deviations of the known documents. Words with zero variance are excluded.
    Each task compares a block of documents with a block of author profiles.
    """
    rate_stats = summarize_rates(explode_rate_vectors(known, vocabulary))
    stddevs = dict(rate_stats.select("pos", "spread").dropna().collect())
    if not stddevs:
        return known.sparkSession.createDataFrame([], _ATTRIBUTIONS_SCHEMA)

    documents = unknown.select("doc", "rates")
    profiles = checkpoint(_author_profiles(known))
    block_counts = {
        "doc": documents.count() // DOCUMENTS_PER_BLOCK + 1,
        "author_id": profiles.count() // PROFILES_PER_BLOCK + 1,
    }

    def replicate_to_tiles(df: DataFrame, key: str, other_key: str) -> GroupedData:
        block_id = pmod(F.hash(key), lit(block_counts[key]))
        other_block_ids = explode(sequence(lit(0), lit(block_counts[other_key] - 1)))
        tiled = df.withColumns(
            {f"{key}_block": block_id, f"{other_key}_block": other_block_ids}
        )
        return tiled.groupBy("doc_block", "author_id_block")

    def score_tile(document_block: pa.Table, profile_block: pa.Table) -> pa.Table:
        return _nearest_profile(
            document_block, profile_block.sort_by("author_id"), stddevs
        )

    tiles = replicate_to_tiles(documents, "doc", "author_id").cogroup(
        replicate_to_tiles(profiles, "author_id", "doc")
    )
    order = [rint(col("delta") * 10**_DELTA_DECIMALS), "author_id"]
    return top_n_per_group(
        tiles.applyInArrow(score_tile, _ATTRIBUTIONS_SCHEMA), ["doc"], order, 1
    ).drop("rank")


def _author_profiles(known: DataFrame) -> DataFrame:
    exploded = known.select("author_id", posexplode("rates").alias("pos", "rate"))
    means = exploded.groupBy("author_id", "pos").agg(avg("rate").alias("rate"))
    rates = sort_array(collect_list(struct("pos", "rate"))).getField("rate")
    return means.groupBy("author_id").agg(rates.alias("rates"))


def _nearest_profile(
    documents: pa.Table, authors: pa.Table, stddevs: dict[int, float]
) -> pa.Table:
    nearest = np.zeros(0, np.int64)
    min_deltas = np.zeros(0)
    if len(documents) and len(authors):
        rates = to_matrix(documents["rates"])
        profiles = to_matrix(authors["rates"])
        weights = np.zeros(profiles.shape[1])
        weights[list(stddevs)] = 1 / (len(stddevs) * np.array(list(stddevs.values())))
        deltas = np.array([np.abs(rates - profile) @ weights for profile in profiles])
        nearest = deltas.round(_DELTA_DECIMALS).argmin(axis=0)
        min_deltas = deltas[nearest, np.arange(len(rates))]
    id_columns = {
        "doc": documents["doc"][: len(nearest)],
        "author_id": authors["author_id"].take(nearest),
    }
    return pa.table({**id_columns, "delta": min_deltas})
