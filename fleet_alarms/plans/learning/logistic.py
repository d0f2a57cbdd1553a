"""Logistic regression for the binary classification jobs."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# L2 regularization strength as an equivalent number of examples, so its effect shrinks as the training set grows.
_PRIOR_EXAMPLES = 10


def with_predicted_probability(
    scoring_df: DataFrame, train_df: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Fit the boolean `label_col` of `train_df` on its `features`, an array of doubles, and score `scoring_df`.

    Iteratively reweighted least squares (IRLS) needs a few passes over the training data, whereas a gradient
    method needs dozens. If either class is missing from the training data, every row gets the smoothed base rate.
    """
    n_examples, n_positive = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if not 0 < n_positive < n_examples:
        return scoring_df.withColumn(
            output_col, F.lit((n_positive + 1) / (n_examples + 2))
        )
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=_PRIOR_EXAMPLES / n_examples,
        tol=1e-3,
        predictionCol=output_col,
    )
    feature_vector = array_to_vector("features")
    model = regression.fit(
        train_df.select(
            feature_vector.alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
    )
    return model.transform(scoring_df.withColumn("features", feature_vector))
