"""Customer segmentation into personas by payment amount, frequency and timing."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, greatest, lit, log

from tallyhouse.functions.measures import mean_amount
from tallyhouse.functions.predicates import has_customer, has_time
from tallyhouse.rules import TIME_SEGMENTS
from tallyhouse.sources.scratch import materialize


def assign_personas(
    payments: DataFrame, num_personas: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster customers with k-means on standardized behavioral features.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` fits is used.
    """
    time_flags = [
        col("is_weekend"),
        *(col("time_segment") == name for name in TIME_SEGMENTS),
    ]
    features = array(
        log(count("*")),
        log(greatest(mean_amount(), F.min("amount"))),
        *(count_if(flag) / count("*") for flag in time_flags),
    )
    customers = materialize(
        payments.filter(has_time() & has_customer())
        .groupBy("customer_id")
        .agg(count("*").alias("payments"), features.alias("habits"))
    ).withColumn("habits", array_to_vector("habits"))
    if customers.isEmpty():
        return customers.select("customer_id", "payments", lit(0).alias("persona"))

    scaler = StandardScaler(inputCol="habits", outputCol="features", withMean=True)
    scaled = scaler.fit(customers).transform(customers)
    # Use one initialization step per cluster so that even single-customer clusters are found.
    kmeans = KMeans(k=num_personas, initSteps=num_personas, tol=0.005, maxIter=100)
    models = (kmeans.fit(scaled, {kmeans.seed: seed}) for seed in range(num_runs))
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(scaled).selectExpr(
        "customer_id", "payments", "prediction AS persona"
    )
