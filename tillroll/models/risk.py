"""Logistic regression shared by the binary classification models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit


def with_risk(df: DataFrame, train_df: DataFrame, label_col: str) -> DataFrame:
    """Add ``risk``, the probability that ``label_col`` is true given the ``features`` array.

    If ``train_df`` has fewer than two classes, every row gets the Laplace-smoothed positive rate.
    """
    num_rows, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if not 0 < num_positives < num_rows:
        return df.withColumn("risk", lit((num_positives + 1) / (num_rows + 2)))
    inputs = {
        "features": array_to_vector(col("features")),
        "label": col(label_col).cast("int"),
    }
    model = LogisticRegression(regParam=1 / num_rows, tol=1e-5).fit(
        train_df.withColumns(inputs)
    )
    scored = model.transform(df.withColumns(inputs))
    return scored.withColumn("risk", vector_to_array(col("probability"))[1])
