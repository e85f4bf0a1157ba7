"""The mean-price baseline that every trained model must outperform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, var_pop

from dishworth.functions.numbers import finite_or_null
from dishworth.operators.splitting import TRAIN, in_split


def evaluate_baseline(df: DataFrame, price_col: str) -> DataFrame:
    """Return row counts, MSE and RMSE per split when predicting the mean finite train price."""
    finite_price = finite_or_null(price_col)
    stats_df = df.groupBy("split").agg(
        count("*").alias("row_count"),
        count(finite_price).alias("priced_rows"),
        avg(finite_price).alias("mean"),
        var_pop(finite_price).alias("variance"),
    )
    stats_df = stats_df.withColumn(
        "baseline", df.filter(in_split(TRAIN)).agg(avg(finite_price)).scalar()
    )
    mse = col("variance") + F.pow(col("mean") - col("baseline"), 2)
    return stats_df.withColumns({"mse": mse, "rmse": sqrt(mse)}).drop(
        "mean", "variance"
    )
