"""Weekly retraining: tune only on demand drift, and promote only a model that meets the improvement threshold."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import as_struct_subquery, as_array_subquery
from tillcast.models import tuning
from tillcast.models.additive import AdditiveForecaster
from tillcast.models.hybrid import DEFAULT_SETTINGS, SETTINGS_SCHEMA, HybridForecaster
from tillcast.operators import drift, scoring, series
from tillcast.operators.blending import EQUAL_WEIGHT, blend
from tillcast.operators.catalogue import filter_to_scope
from tillcast.operators.daily_demand import PRODUCT_DAY, repartition_by_product
from tillcast.operators.scoring import ROLES
from tillcast.operators.validation import check_training_input
from tillcast.plans import records
from tillcast.plans.evaluation import DECISION_SCHEMA, publish_decision
from tillcast.plans.forecasts import HYBRID_CALENDAR, HYBRID_MODELS
from tillcast.plans.inputs import read_demand
from tillcast.session import cached, checkpoint, run_concurrently
from tillcast.settings import (
    ALL_ELIGIBLE_PRODUCTS,
    HORIZON_DAYS,
    RETRAINING_PERIODS,
    TRAINING_CUTOFF,
    VALIDATION_DAYS,
    MonitoringPeriods,
    ProductScope,
)
from tillcast.sources import schemas
from tillcast.sources.outputs import OutputFolder, new_run_id
from tillcast.sources.run_log import append_runs
from tillcast.sources.tables import read_table

EXPERIMENT = "weekly-retraining"
TUNED_SETTINGS_TABLE = "steps/tuned_settings"


def _summarise_eligible_drift(
    demand: DataFrame, periods: MonitoringPeriods, scope: ProductScope
) -> DataFrame:
    features = drift.monitored_features(filter_to_scope(demand, scope), periods)
    return drift.drift_summary(drift.feature_scores(features))


def retraining_drift_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: MonitoringPeriods = RETRAINING_PERIODS,
    scope: ProductScope = ALL_ELIGIBLE_PRODUCTS,
) -> DataFrame:
    """Return the eligible products' drift summary and whether tuning would run, with and without ``force_tuning``."""
    summary = _summarise_eligible_drift(read_demand(spark, data_dir), periods, scope)
    return summary.withColumn("force_tuning", F.explode(F.lit([False, True]))).select(
        "force_tuning",
        "min_score",
        "max_score",
        "drifted_features",
        "dataset_drift",
        (F.col("dataset_drift") | F.col("force_tuning")).alias("tuning_executed"),
    )


@contextmanager
def cached_history(
    demand: DataFrame, scope: ProductScope = ALL_ELIGIBLE_PRODUCTS
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Cache and yield sorted daily demand and the eligible products' timelines, for reuse by runs in the block."""
    with (
        cached(
            repartition_by_product(demand).sortWithinPartitions(*PRODUCT_DAY)
        ) as daily,
        cached(series.eligible_timelines(daily, scope)) as timelines,
    ):
        yield daily, timelines


def _tune(
    hybrid: HybridForecaster, product_series: DataFrame, cutoff: date
) -> DataFrame:
    trials = tuning.run_trials(
        tuning.build_validation_series(product_series, cutoff, VALIDATION_DAYS),
        hybrid.components,
    )
    return tuning.best_settings(trials, hybrid.components)


def _evaluate_candidates(
    hybrid: HybridForecaster,
    product_series: DataFrame,
    candidates: DataFrame,
    horizon: int,
    min_improvement_pct: float,
) -> DataFrame:
    """Compare the saved candidates with the default settings on each product's first ``horizon`` holdout rows."""
    has_enough_rows = (F.size("history") >= scoring.MIN_EVALUATION_HISTORY) & (
        F.size("targets") >= horizon
    )
    evaluation_series = product_series.filter(has_enough_rows).withColumn(
        "targets", F.slice("targets", 1, horizon)
    )
    candidate_models = candidates.select(
        "stock_code", *(component.name for component in hybrid.components)
    )
    forecasts = {}
    for component in hybrid.components:
        forecasts[f"production_{component.name}"] = component.forecast()["predicted"]
        forecasts[f"candidate_{component.name}"] = component.predict(
            F.col(component.name), F.col("targets.demand_date")
        )["predicted"]
    daily_forecasts = series.explode_targets(
        evaluation_series.join(candidate_models, "stock_code"), forecasts
    )
    blends = {
        f"{role}_prediction": blend(
            EQUAL_WEIGHT, f"{role}_additive", f"{role}_sequence"
        )
        for role in ROLES
    }
    return scoring.decide_promotion(
        daily_forecasts.withColumns(blends), min_improvement_pct
    )


def _record_run(
    root: OutputFolder,
    run_id: str,
    summary: DataFrame,
    candidates: DataFrame,
    cutoff: date,
    horizon: int,
) -> None:
    """Write the manifest and the run summary, then append the run to the run log."""
    outputs = root.for_run(run_id)
    grouped_by_settings = candidates.groupBy(
        "trend_flexibility", "seasonality_strength", "lookback"
    )
    manifest = records.model_manifest(
        root.spark,
        run_id,
        cutoff,
        horizon,
        VALIDATION_DAYS,
        models_at=F.lit(outputs.location(HYBRID_MODELS)),
        additive_weight=F.lit(EQUAL_WEIGHT),
        candidate_settings=as_array_subquery(
            grouped_by_settings.agg(F.count("*").alias("products"))
        ),
        outcome=as_struct_subquery(
            summary.select("drift", "tuning_executed", "evaluation")
        ),
    )
    run_concurrently(
        root.spark,
        lambda: outputs.write_json("model_manifest", manifest),
        lambda: outputs.write_json("run_summary", summary),
    )
    mae_columns = {f"{role}_mae": F.col(f"evaluation.{role}_mae") for role in ROLES}
    is_promoted = F.col("evaluation.decision") == scoring.PROMOTED
    active_mae = F.when(is_promoted, mae_columns["candidate_mae"]).otherwise(
        mae_columns["production_mae"]
    )
    report = records.build_run_reports(
        summary.withColumn("model_name", F.lit("hybrid")),
        EXPERIMENT,
        cutoff,
        horizon,
        hyperparameters={
            "dataset_drift": F.col("drift.dataset_drift"),
            "tuning_executed": F.col("tuning_executed"),
            "decision": F.col("evaluation.decision"),
        },
        val_metrics={},
        holdout_metrics={**mae_columns, "mae": active_mae},
    )
    append_runs(root, report)


def weekly_retraining_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    force_tuning: bool = False,
    scope: ProductScope = ALL_ELIGIBLE_PRODUCTS,
    min_improvement_pct: float = scoring.MIN_IMPROVEMENT_PCT,
    reference_start: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Validate demand, check drift, tune if needed, train a candidate, and decide whether to promote it.

    Writes the candidate models, the decision and its metrics, a manifest and a summary to the run
    folder, and appends one run to the run log. Every step persists its result, so rerunning with the
    same ``run_id`` resumes after the last completed step without duplicating log entries.

    The candidate is evaluated on the ``horizon`` rows after ``cutoff``. Demand after ``last_day`` is excluded, so an
    earlier cutoff evaluates on validation days without using the holdout. The drift periods shift with the
    cutoff; ``reference_start`` overrides the start of the reference period.
    """
    run_id = run_id or new_run_id()
    demand = read_demand(spark, data_dir)
    holidays = read_table(spark, data_dir, "shop_holidays")
    if last_day is not None:
        demand = demand.filter(F.col("demand_date") <= last_day)
    periods = RETRAINING_PERIODS.moved_to(cutoff)
    periods = replace(
        periods, reference_start=reference_start or periods.reference_start
    )
    root = OutputFolder.at(spark, output_dir)
    outputs = root.for_run(run_id)
    outputs.pin_settings(
        "retraining_settings",
        {
            "cutoff": cutoff,
            "horizon": horizon,
            "force_tuning": force_tuning,
            "scope": scope,
            "min_improvement_pct": min_improvement_pct,
            "reference_start": periods.reference_start,
            "last_day": last_day,
        },
    )

    # Read, shuffle and aggregate the history by product once. Every step below reuses this partitioning.
    with cached_history(demand, scope) as (daily, timelines):
        input_summary = outputs.step(
            "steps/input",
            lambda: check_training_input(daily, cutoff, scope.min_active_days),
        )
        drift_summary = outputs.step(
            "steps/drift", lambda: _summarise_eligible_drift(daily, periods, scope)
        )
        should_tune = force_tuning or drift_summary.first().dataset_drift

        hybrid = HybridForecaster(
            AdditiveForecaster.with_calendar(
                outputs.step(HYBRID_CALENDAR, lambda: holidays)
            )
        )
        product_series = series.split_timelines_at(timelines, cutoff)
        tuned_settings = (
            outputs.step(
                TUNED_SETTINGS_TABLE, lambda: _tune(hybrid, product_series, cutoff)
            )
            if should_tune
            else None
        )
        candidates = outputs.step(
            HYBRID_MODELS,
            lambda: hybrid.fit(
                series.with_horizon_targets(product_series, horizon),
                cutoff,
                tuned_settings,
            ),
        )
        decision = outputs.step(
            "steps/evaluation",
            lambda: _evaluate_candidates(
                hybrid, product_series, candidates, horizon, min_improvement_pct
            ),
        )

    outcome = decision.select(
        F.lit(run_id).alias("run_id"),
        F.lit(cutoff).alias("cutoff_date"),
        as_struct_subquery(input_summary).alias("input"),
        as_struct_subquery(drift_summary).alias("drift"),
        F.lit(should_tune).alias("tuning_executed"),
        F.struct("*").alias("evaluation"),
    )
    summary, _ = run_concurrently(
        spark,
        lambda: checkpoint(outcome),
        lambda: publish_decision(outputs, decision, min_improvement_pct),
    )
    _record_run(root, run_id, summary, candidates, cutoff, horizon)
    return summary.select(
        "input.eligible_products",
        "input.train_rows",
        "input.holdout_rows",
        "drift.drifted_features",
        "tuning_executed",
        F.col("evaluation.products").alias("evaluated_products"),
        *(
            f"evaluation.{name}"
            for name in (
                "production_mae",
                "candidate_mae",
                "improvement_pct",
                "decision",
            )
        ),
    )


def promoted_model_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    promotion_days: int = VALIDATION_DAYS,
    min_improvement_pct: float = scoring.MIN_IMPROVEMENT_PCT,
    scope: ProductScope = ALL_ELIGIBLE_PRODUCTS,
) -> DataFrame:
    """Tune a candidate, evaluate it on the last ``promotion_days``, and forecast all products with the selected model.

    Tuning uses only the days before the evaluation period, and demand after ``cutoff`` is excluded. Writes
    all retraining outputs and those of :func:`forecast_with_selected_model` to the run folder.
    """
    run_id = run_id or new_run_id()
    root = OutputFolder.at(spark, output_dir)
    weekly_retraining_run(
        spark,
        data_dir,
        root.path,
        run_id=run_id,
        cutoff=cutoff - timedelta(days=promotion_days),
        horizon=promotion_days,
        force_tuning=True,
        scope=scope,
        min_improvement_pct=min_improvement_pct,
        last_day=cutoff,
    )
    return forecast_with_selected_model(
        root.for_run(run_id), read_demand(spark, data_dir), cutoff, horizon
    )


def forecast_with_selected_model(
    outputs: OutputFolder, demand: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Refit on the full history and forecast, using a retraining run's saved settings and promotion decision.

    Saves the selected model under ``active_model``. ``promoted_forecast`` includes production and candidate predictions.
    """
    decision = outputs.read_json("promotion_decision", DECISION_SCHEMA).first()
    if decision is None:
        raise FileNotFoundError(f"No promotion decision in {outputs.path}")
    calendar = outputs.read_table(HYBRID_CALENDAR, schemas.SHOP_HOLIDAYS)
    hybrid = HybridForecaster(AdditiveForecaster.with_calendar(calendar))
    settings = {
        "production": None,
        "candidate": outputs.read_table(TUNED_SETTINGS_TABLE, SETTINGS_SCHEMA),
    }
    active_model_outputs = OutputFolder(outputs.spark, outputs.location("active_model"))
    active_model_outputs.write_table(HYBRID_CALENDAR, calendar)

    with cached(series.pack_history(demand, cutoff, horizon)) as product_series:
        models = {
            role: hybrid.fit(product_series, cutoff, settings[role]) for role in ROLES
        }
        models[decision.active_model] = active_model_outputs.write_table(
            HYBRID_MODELS, models[decision.active_model]
        )
        join_keys = ["stock_code", "forecast_date"]
        production, candidate = (
            hybrid.predict(models[role]).withColumnRenamed(
                "predicted_demand", f"{role}_prediction"
            )
            for role in ROLES
        )
        forecast = candidate.join(
            production.select(*join_keys, "production_prediction"), join_keys
        ).select(
            *join_keys,
            F.lit(decision.products).cast("bigint").alias("evaluated_products"),
            F.lit(decision.improvement_pct).cast("double").alias("improvement_pct"),
            F.lit(decision.active_model).alias("active_model"),
            *(name for name in DEFAULT_SETTINGS if name != "additive_weight"),
            *(f"{role}_prediction" for role in ROLES),
            F.col(f"{decision.active_model}_prediction").alias("predicted_demand"),
        )
        return outputs.write_table("promoted_forecast", forecast)
