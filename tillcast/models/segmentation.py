"""Customer segmentation using k-means on standardised recency, frequency and monetary (RFM) features."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from tillcast.models.training import repartition_deterministically
from tillcast.operators.customers import RFM_MEASURES
from tillcast.session import checkpoint, run_concurrently
from tillcast.settings import SEED

NUM_SEGMENTS = 4
NUM_RESTARTS = 10

# The default block solver fails when there are fewer distinct customers than segments.
KMEANS_PARAMS = {"maxIter": 100, "solver": "row"}

# Restarts whose costs are within this relative tolerance are treated as the same clustering.
COST_TOLERANCE = 1e-9


def fit_segments(
    customers: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    num_restarts: int = NUM_RESTARTS,
    seed: int = SEED,
) -> PipelineModel:
    """Fit the scaler and several k-means restarts, and return a persistable pipeline with the best one.

    Restarts run concurrently. Ties go to the first restart, so that cluster IDs are stable
    across runs.
    """
    assembler = VectorAssembler(inputCols=list(RFM_MEASURES), outputCol="measures")
    scaler = StandardScaler(inputCol="measures", outputCol="point", withMean=True).fit(
        assembler.transform(customers)
    )
    partitioned_df = repartition_deterministically(
        customers, "customer_id", customers.count()
    )
    features_df = checkpoint(
        scaler.transform(assembler.transform(partitioned_df)).select("point")
    )
    estimators = [
        KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=num_segments,
            seed=seed + restart,
            **KMEANS_PARAMS
        )
        for restart in range(num_restarts)
    ]
    models = run_concurrently(
        customers.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    costs = [model.summary.trainingCost for model in models]
    best_model = next(
        model
        for model, cost in zip(models, costs)
        if cost <= min(costs) * (1 + COST_TOLERANCE)
    )
    return PipelineModel([assembler, scaler, best_model])


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add a ``cluster`` column with the ID of each customer's nearest centroid."""
    return model.transform(customers).select(*customers.columns, "cluster")
