"""Wait time and compliance models: a case-mix index, linear trends, and the probability of missing the benchmark."""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    posexplode,
    regr_slope,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from waitmark.functions.measures import (
    NEAR_MISS_THRESHOLD,
    avg_compliance,
    wait_total_aggs,
)
from waitmark.operators.skew import broadcast_if_small, colocate_by_keys, skew_join
from waitmark.schema import HOSPITALS, PERIODS, PROCEDURES, WAITS
from waitmark.sources.storage import (
    materialize,
    new_scratch_path,
    read_table,
    scratch_scope,
)

log = logging.getLogger(__name__)

PROCEDURE_PERIOD_KEY = ["procedure_id", "period_id"]
SERIES_KEY = ["hospital_id", "procedure_id"]
FEATURES = ["procedure_level", "hospital_lead", "series_lead", "series_misses"]

# Exponential decay factor: the weight of a year relative to the following year.
YEARLY_DECAY = 0.8
# Weight of the zero-effect prior, which shrinks estimates from short histories towards zero.
PRIOR_WEIGHT = 0.3
REGULARIZATION = 1e-3


def case_mix_wait_index(
    spark: SparkSession, warehouse: str, *, passes: int = 10
) -> DataFrame:
    """Compute each hospital's case-mix-adjusted wait index, where 1.2 means 20% longer than expected.

    Log wait time is modeled as a hospital effect plus a cell (procedure and period) effect. Each pass
    updates the cell effects and then the hospital effects to their mean residuals. The totals stay
    partitioned by hospital throughout, so each pass shuffles only one row per cell.
    """
    if passes < 1:
        raise ValueError("At least one pass is needed")
    waits = read_table(spark, warehouse, WAITS)
    totals = (
        waits.filter(col("p90_wait_days") > 0)
        .groupBy("hospital_id", *PROCEDURE_PERIOD_KEY)
        .agg(
            F.count("*").alias("records"),
            F.sum(F.log("p90_wait_days")).alias("log_sum"),
        )
        .repartition("hospital_id")
        .sortWithinPartitions("hospital_id")
        .persist()
    )
    count = F.sum("records")
    by_hospital = Window.partitionBy("hospital_id")
    cell_residual = F.sum(col("log_sum") - col("records") * col("hospital_effect"))
    hospital_residual = F.sum(col("log_sum") - col("records") * col("cell_effect"))
    try:
        with scratch_scope() as scope:
            fitted = totals.withColumn("hospital_effect", lit(0.0))
            for _ in range(passes):
                cells = materialize(
                    fitted.groupBy(PROCEDURE_PERIOD_KEY).agg(
                        (cell_residual / count).alias("cell_effect")
                    )
                )
                fitted = totals.join(broadcast_if_small(cells), PROCEDURE_PERIOD_KEY)
                fitted = fitted.withColumn(
                    "hospital_effect",
                    hospital_residual.over(by_hospital) / count.over(by_hospital),
                )
            wait_indexes = fitted.groupBy("hospital_id").agg(
                count.alias("record_count"),
                exp(F.sum("log_sum") / count).alias("geometric_mean_p90"),
                exp(hospital_residual / count).alias("wait_index"),
            )
            return scope.keep(materialize(wait_indexes))
    finally:
        totals.unpersist()


def wait_trend_forecast(
    spark: SparkSession, warehouse: str, *, min_years: int = 3
) -> DataFrame:
    """Fit a least-squares trend to yearly wait times per hospital and procedure, and forecast one year ahead.

    Pandemic years are excluded, all years are weighted equally, and forecasts are floored at zero.
    """
    waits = read_table(spark, warehouse, WAITS)
    periods = read_table(spark, warehouse, PERIODS)
    non_covid_periods = periods.filter(~col("is_covid_period"))
    slope = regr_slope("wait", "fiscal_year")
    next_year = F.max("fiscal_year") + 1
    forecast = avg("wait") + slope * (next_year - avg("fiscal_year"))

    def aggregate_year(year: int | None) -> Column:
        wait = when(col("fiscal_year").eqNullSafe(year), col("p90_wait_days"))
        mean = (F.sum(wait) * 10).cast("long") / (F.count(wait) * 10)
        return struct(lit(year).cast("int").alias("fiscal_year"), mean.alias("wait"))

    # Grouping by year would barely reduce the row count, so pivot the few years of each series into a single row.
    years = [
        year
        for (year,) in non_covid_periods.select("fiscal_year")
        .distinct()
        .orderBy("fiscal_year")
        .collect()
    ]
    return (
        colocate_by_keys(waits.filter(col("p90_wait_days").isNotNull()), *SERIES_KEY)
        .join(broadcast_if_small(non_covid_periods), "period_id")
        .groupBy(SERIES_KEY)
        .agg(array(*map(aggregate_year, years or [None])).alias("points"))
        .select(*SERIES_KEY, inline("points"))
        .filter(col("wait").isNotNull())
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("years_used"),
            slope.alias("slope_days_per_year"),
            next_year.alias("forecast_year"),
            greatest(forecast, lit(0)).alias("forecast_p90"),
        )
        .filter(col("years_used") >= max(min_years, 2))
    )


def benchmark_miss_model(
    spark: SparkSession, warehouse: str, *, year: int = 2023, target: str | None = None
) -> DataFrame:
    """Return the predicted probability of compliance below 70%, and the actual outcome, for each record in `year`.

    The history of each hospital and procedure pair (a *series*) is aggregated into a few features. A logistic
    regression is trained on the last observed year's outcomes, using features computed from the years before it,
    and is then applied to features computed from the years before `year`. Predictions are written to
    `miss_predictions`, and error metrics are logged and written to `miss_error`.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    procedures = read_table(spark, warehouse, PROCEDURES)
    periods = read_table(spark, warehouse, PERIODS)
    fiscal_year = col("fiscal_year")
    compliance = col("pct_within_benchmark")
    missed = compliance < NEAR_MISS_THRESHOLD

    baselines = materialize(
        waits.groupBy(PROCEDURE_PERIOD_KEY)
        .agg(*wait_total_aggs())
        .join(procedures, "procedure_id", "left_semi")
        .join(periods.filter(fiscal_year <= year), "period_id")
        .select(
            *PROCEDURE_PERIOD_KEY,
            fiscal_year,
            avg_compliance(rounded=False).alias("usual"),
        )
    )
    history = baselines.filter((fiscal_year < year) & col("usual").isNotNull())
    train_year = history.agg(coalesce(F.max(fiscal_year), lit(year - 1))).first()[0]

    # The `lead` features measure compliance above the procedure's average that year, which controls for year effects.
    weighted_baselines = baselines
    feature_aggs = []
    features = []
    by_hospital = Window.partitionBy("hospital_id")
    by_procedure = Window.partitionBy("procedure_id")
    for snapshot, cutoff_year in {"earlier": train_year, "latest": year}.items():
        in_history = (fiscal_year < cutoff_year) & col("usual").isNotNull()
        weighted_baselines = weighted_baselines.withColumn(
            snapshot,
            when(in_history, F.pow(lit(YEARLY_DECAY), cutoff_year - 1 - fiscal_year)),
        )
        weight = col(snapshot)
        levels = (
            try_divide(
                F.sum(weight * col("usual")).over(window), F.sum(weight).over(window)
            )
            for window in (by_procedure, Window.partitionBy())
        )
        weighted_baselines = weighted_baselines.withColumn(
            f"{snapshot}_level", coalesce(*levels, lit(0))
        )
        feature_aggs += [
            F.max(f"{snapshot}_level").alias(f"{snapshot}_level"),
            zeroifnull(F.sum(when(compliance.isNotNull(), weight))).alias(
                f"{snapshot}_weight"
            ),
            zeroifnull(F.sum(weight * (compliance - col("usual")))).alias(
                f"{snapshot}_lead"
            ),
            zeroifnull(F.sum(weight * missed.cast("int"))).alias(f"{snapshot}_misses"),
        ]
        level, weight_sum, lead, misses = (
            col(f"{snapshot}_{name}") for name in ("level", "weight", "lead", "misses")
        )
        features.append(
            struct(
                level.alias("procedure_level"),
                (
                    F.sum(lead).over(by_hospital)
                    / (F.sum(weight_sum).over(by_hospital) + PRIOR_WEIGHT)
                ).alias("hospital_lead"),
                (lead / (weight_sum + PRIOR_WEIGHT)).alias("series_lead"),
                (misses / (weight_sum + PRIOR_WEIGHT)).alias("series_misses"),
            ).alias(snapshot)
        )
    label_aggs = {
        "last_miss_rate": avg(when(fiscal_year == train_year, missed.cast("int"))),
        "misses": count_if(missed & (fiscal_year < year)),
        "reports": F.count(when(fiscal_year < year, compliance)),
    }
    series = materialize(
        colocate_by_keys(waits, *SERIES_KEY)
        .join(
            broadcast_if_small(weighted_baselines, no_larger_than=baselines),
            PROCEDURE_PERIOD_KEY,
        )
        .groupBy(SERIES_KEY)
        .agg(*feature_aggs, *(agg.alias(name) for name, agg in label_aggs.items()))
        .join(hospitals, "hospital_id", "left_semi")
        .select(*SERIES_KEY, *features, *label_aggs)
    )

    log_odds = _fit_log_odds(
        series.select("earlier.*", "last_miss_rate").dropna(subset="last_miss_rate")
    )
    probability = F.round(1 / (1 + exp(-log_odds)), 6)
    scores = series.select(*SERIES_KEY, "latest.*").select(
        *SERIES_KEY, probability.alias("miss_probability")
    )
    records = waits.join(
        broadcast_if_small(periods.filter(fiscal_year == year)),
        "period_id",
        "left_semi",
    )
    target = target or new_scratch_path(spark, "benchmark-miss")
    # Pass a row count: series with little history have identical features, so on-disk size understates the data.
    (
        skew_join(
            records, scores, SERIES_KEY, salt="record_id", side_rows=series.count()
        )
        .select("record_id", *SERIES_KEY, missed.alias("missed"), "miss_probability")
        .write.parquet(f"{target}/miss_predictions.parquet", mode="overwrite")
    )

    predictions = spark.read.parquet(f"{target}/miss_predictions.parquet")
    base_rate = series.agg(
        coalesce(try_divide(F.sum("misses"), F.sum("reports")), lit(0.5))
    ).first()[0]
    label = col("missed").cast("int")
    metrics = predictions.select(
        lit(year).alias("fiscal_year"),
        F.count(label).alias("scored_records"),
        avg((col("miss_probability") - label) ** 2).alias("model_error"),
        avg((base_rate - label) ** 2).alias("baseline_error"),
    )
    metrics.write.parquet(f"{target}/miss_error.parquet", mode="overwrite")
    log.info(
        "Benchmark miss model: %s",
        spark.read.parquet(f"{target}/miss_error.parquet").first().asDict(),
    )
    return predictions


def benchmark_miss_error(
    spark: SparkSession, warehouse: str, *, year: int = 2023, target: str | None = None
) -> DataFrame:
    """Return the mean squared error in `year` of the miss model and of a historical miss rate baseline."""
    target = target or new_scratch_path(spark, "benchmark-miss")
    benchmark_miss_model(spark, warehouse, year=year, target=target)
    return spark.read.parquet(f"{target}/miss_error.parquet")


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit a logistic regression with equal weight per series, and return the log-odds expression over `FEATURES`."""
    miss_rate = col("last_miss_rate")
    positives, total = train_df.agg(zeroifnull(F.sum(miss_rate)), F.count("*")).first()
    if positives in (0, total):
        # A classifier needs both classes, so fall back to the Laplace-smoothed miss rate.
        return lit(math.log((positives + 1) / (total - positives + 1)))
    weighted_labels = posexplode(array(1 - miss_rate, miss_rate)).alias(
        "label", "weight"
    )
    labeled_df = train_df.select(*FEATURES, weighted_labels).filter(col("weight") > 0)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        labeled_df
    )
    model = LogisticRegression(weightCol="weight", regParam=REGULARIZATION).fit(vectors)
    coefficients = model.coefficients.toArray().tolist()
    return (
        sum(col(name) * coef for name, coef in zip(FEATURES, coefficients))
        + model.intercept
    )
