"""Patient segmentation by hospital utilisation."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.session import run_concurrently
from wardhouse.sources.scratch import materialize

MEASURES = ("visits", "no_shows", "lab_count", "abnormal_count", "billed")


def segment_patients(usage: DataFrame, k: int = 5, num_runs: int = 4) -> DataFrame:
    """Cluster patients with k-means and return their measures with a zero-based ``segment``.

    Measures are log-scaled and standardised so that neither billed amounts nor a few high-volume ids
    dominate. K-means only finds a local optimum, so the lowest-cost model of ``num_runs`` runs is used.
    """
    usage = materialize(usage.select("patient_id", *MEASURES), "usage")
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    means, stddevs = usage.agg(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    ).first()
    z_scores = {
        f"{name}_score": (log_col - mean) / stddev
        for name, log_col, mean, stddev in zip(
            MEASURES, log_cols, means, stddevs, strict=True
        )
        if stddev
    }
    if not z_scores:
        return usage.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")
    vectors = assembler.transform(usage.withColumns(z_scores))
    fit_tasks = [
        partial(KMeans(k=k, seed=seed, predictionCol="segment").fit, vectors)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(usage.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors).select(*usage.columns, "segment")
