"""Models of programme cohorts: a dropout-rate regression and clusters of flow trajectories.

A cohort is a programme's intake of one entry year, followed over reference years. Both models
train with Spark ML on features built by aggregations over the current flow rows; the train/test
split is a hash of the programme code, so a programme never sits on both sides and reruns give
the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.operators.sketches import hash_uniform
from edulake.plans.flow import current_flow
from edulake.sources.tables import ensure_checkpoint_dir

COHORT = ["CO_CURSO", "NU_ANO_INGRESSO"]
CATEGORICAL = ["TP_CATEGORIA_ADMINISTRATIVA", "TP_ORGANIZACAO_ACADEMICA", "TP_GRAU_ACADEMICO", "TP_MODALIDADE_ENSINO", "CO_CINE_AREA_GERAL", "CO_REGIAO"]
TEST_FRACTION = 0.2
SEED = 20240601


def final_dropout(current: DataFrame) -> DataFrame:
    """Per cohort, the attributes and cumulative dropout rate (TDA) of its last reference year with a rate."""
    last = current.filter(F.col("TDA").isNotNull()).groupBy(*COHORT).agg(
        F.max_by(F.struct(*CATEGORICAL, "TDA"), "NU_ANO_REFERENCIA").alias("last")
    )
    return last.select(*COHORT, *[F.col(f"last.{c}").alias(c) for c in CATEGORICAL], F.col("last.TDA").alias("label"))


def _metrics(pred: DataFrame, model: str) -> DataFrame:
    err = F.col("prediction") - F.col("label")
    per_split = pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        F.var_pop("label").alias("var"),
    )
    return per_split.select(
        F.lit(model).alias("model"),
        "split",
        "cohorts",
        "rmse",
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * F.col("cohorts"))).alias("r2"),
    )


def dropout_rate_model(spark: SparkSession, source_dir: str, max_iter: int = 20, max_depth: int = 5) -> DataFrame:
    """Train a gradient-boosted regression of cohorts' final cumulative dropout rate on category,
    organisation, degree, modality, field and region; report RMSE, MAE and R² on train and
    held-out cohorts next to a mean-only baseline: ``model, split, cohorts, rmse, mae, r2`` (``r2`` is NULL where all labels are equal)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    data = final_dropout(current_flow(spark, source_dir, [*CATEGORICAL, "TDA"]))
    codes = [F.coalesce(F.col(c), F.lit(-1)).cast("int") + 1 for c in CATEGORICAL]
    data = data.select(*COHORT, *[c.alias(f"{n}_code") for c, n in zip(codes, CATEGORICAL)], "label")
    data = data.withColumn("split", F.when(hash_uniform(["CO_CURSO"], SEED) < TEST_FRACTION, F.lit("test")).otherwise(F.lit("train")))
    # The learner passes over its input many times: store the cohort table once (in the shared
    # checkpoint folder) instead of re-running the merge of all workbooks on every pass.
    ensure_checkpoint_dir(spark)
    data = data.checkpoint()
    encoder = OneHotEncoder(inputCols=[f"{n}_code" for n in CATEGORICAL], outputCols=[f"{n}_vec" for n in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{n}_vec" for n in CATEGORICAL], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=SEED)
    train = data.filter(F.col("split") == "train")
    model = Pipeline(stages=[encoder, assembler, gbt]).fit(train)
    scored = model.transform(data).select("split", "label", "prediction")
    mean = train.agg(F.avg("label")).scalar()
    baseline = data.select("split", "label", mean.alias("prediction"))
    return _metrics(scored, "gradient_boosted_trees").unionByName(_metrics(baseline, "train_mean"))


#: Cohorts are followed from the entry year through at most ten reference years.
TRAJECTORY_YEARS = 10
RATES = ["TAP", "TCA", "TDA"]


def trajectories(current: DataFrame, years: int = TRAJECTORY_YEARS) -> DataFrame:
    """Per cohort, retention, cumulative completion and cumulative dropout for each year since entry
    (0 .. years - 1) as columns ``<rate>_<offset>``; a missing year takes the rate of the latest
    earlier year present, or 0 before any."""
    offset = F.col("NU_ANO_REFERENCIA") - F.col("NU_ANO_INGRESSO")
    aggs = [F.max(F.when(offset == k, F.col(r))).alias(f"{r}_{k}") for r in RATES for k in range(years)]
    wide = current.filter(offset.between(0, years - 1)).groupBy(*COHORT).agg(*aggs)
    out = [F.col(c) for c in COHORT]
    for r in RATES:
        for k in range(years):
            out.append(F.coalesce(*[F.col(f"{r}_{j}") for j in range(k, -1, -1)], F.lit(0.0)).alias(f"{r}_{k}"))
    return wide.select(out)


def programme_rate_clusters(spark: SparkSession, source_dir: str, k: int = 6, years: int = TRAJECTORY_YEARS) -> DataFrame:
    """Cluster cohorts by their yearly retention, completion and dropout trajectories with k-means;
    return each cluster's size and mean trajectory: ``cluster, cohorts, year_offset, tap, tca, tda``."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = [f"{r}_{j}" for r in RATES for j in range(years)]
    ensure_checkpoint_dir(spark)
    traj = trajectories(current_flow(spark, source_dir, RATES), years).checkpoint()
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(traj)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cohorts"))
    means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in feats])
    items = F.array(*[F.struct(F.lit(j).alias("year_offset"), *[F.col(f"{r}_{j}").alias(r.lower()) for r in RATES]) for j in range(years)])
    return means.join(sizes, "cluster").select("cluster", "cohorts", F.inline(items))
