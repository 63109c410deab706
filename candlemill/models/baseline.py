"""Regularized logistic regression, used as the baseline for the tree models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stddev_pop

from candlemill.execution import create_local_dataframe
from candlemill.models.boosting import Examples
from candlemill.schemas import FEATURES

# A feature with a standard deviation below this is rounding noise, and only slows the solver down.
_CONSTANT_TOLERANCE = 1e-9


def fit_logistic_regression(train: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit coefficients minimizing mean log loss plus ``l2_penalty`` times the squared weights.

    The intercept isn't penalized. Returns an empty DataFrame unless ``train`` has both classes.
    """
    spark = train.sparkSession
    schema = "term_name string, coefficient double, train_rows bigint"
    stddevs = train.agg(*map(stddev_pop, FEATURES)).first()
    constant_cols = [
        name for name, std in zip(FEATURES, stddevs) if (std or 0) < _CONSTANT_TOLERANCE
    ]
    examples = Examples.of(train.withColumns(dict.fromkeys(constant_cols, lit(0.0))))
    if not examples.has_both_classes:
        return create_local_dataframe(spark, [], schema)
    # MLlib scales the L2 penalty by 1/2, so double regParam to compensate.
    model = LogisticRegression(
        labelCol="target",
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=500,
        tol=1e-13,
    ).fit(examples.rows)
    terms = {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray())),
    }
    return create_local_dataframe(
        spark, [(*term, examples.count) for term in terms.items()], schema
    )
