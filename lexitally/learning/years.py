"""Predict a document's publication year from drift in the frequencies of common words."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, stddev_pop

# Ridge penalty strength as an equivalent number of documents. It regularizes small training sets,
# while the fit approaches ordinary least squares on large ones.
PRIOR_DOCUMENTS = 20


def fit_year_model(training: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ``pub_year`` on ``rates``, clamped to the training year range."""
    year = col("pub_year")
    n_docs, min_year, max_year, stddev = training.agg(
        count(year), F.min(year), F.max(year), stddev_pop(year)
    ).first()
    # MLlib divides the penalty by the standard deviation of the labels.
    penalty = stddev * PRIOR_DOCUMENTS / n_docs
    regression = LinearRegression(
        labelCol="pub_year", solver="normal", regParam=penalty
    )
    clamp_expr = (
        f"greatest(least(prediction, {max_year}), {min_year}) AS predicted_year"
    )
    clamp = SQLTransformer(statement=f"SELECT *, {clamp_expr} FROM __THIS__")
    return PipelineModel([regression.fit(_with_features(training)), clamp])


def predict_years(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Apply the model, replacing the ``rates`` column with ``predicted_year``."""
    predictions = model.transform(_with_features(documents))
    return predictions.select(*documents.drop("rates").columns, "predicted_year")


def year_rmse(predictions: DataFrame) -> DataFrame:
    """Return the number of ``labelled`` predictions and their root mean squared error in years."""
    error = col("predicted_year") - col("pub_year")
    rmse = sqrt(avg(error * error))
    return predictions.agg(count(error).alias("labelled"), rmse.alias("rmse"))


def _with_features(documents: DataFrame) -> DataFrame:
    return documents.withColumn("features", array_to_vector("rates"))
