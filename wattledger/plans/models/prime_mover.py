"""Imputation of missing prime mover codes from the other columns of a report row.

Prime movers that burn the same fuel differ in heat rate and size, so there is one naive Bayes model
per fuel code, plus an all-fuel fallback for codes not seen in training. The models are built from
integer counts, so they are deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log, transform, when

from wattledger.functions.cells import number
from wattledger.functions.statistics import array_median
from wattledger.layouts import ELECTRIC_FUEL, NET_GENERATION, Metric
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.lookups import CODE_COLUMNS, get_latest_codes
from wattledger.operators.reshape import family_cells
from wattledger.plans.production.releases import load_current_rows
from wattledger.plans.production.series import (
    SERIES_COLUMNS,
    build_series,
    load_series_inputs,
)
from wattledger.sources.tables import read_table, repartition_to_cores
from wattledger.workspace import materialize

# Hold out every fifth plant to evaluate predictions against known codes.
TRAINING_CONDITION = "known_mover IS NOT NULL AND plant_id % 5 != 0"

_MOVER_COLUMN = CODE_COLUMNS["mover"]
_RECORD_COLUMNS = ["record_id", "plant_id", "known_mover"]
_FEATURE_KEY = ["scope", "clue", "value"]
_CATEGORICAL_COLUMNS = [CODE_COLUMNS["mer"], "respondent_frequency"]

# Heat rates are binned in steps of 2 percent and sizes in steps of 60 percent. For smoothing,
# each training row also contributes a lower weight to the neighbouring bins.
_HEAT_RATE_BIN_RATIO = 1.02
_SIZE_BIN_RATIO = 1.6
_SMOOTHING_RADIUS = 2
_ROW_WEIGHT = (_SMOOTHING_RADIUS + 1) ** 2

# Probability assigned to a feature value never observed for a prime mover in training.
_UNSEEN_PROBABILITY = 0.002
_SCORE_SCALE = 1_000_000


def build_mover_features(reports: DataFrame, mover_codes: DataFrame) -> DataFrame:
    """Build deduplicated, binned features per plant record, labelled with ``known_mover`` if its code decodes."""
    known_movers = (
        get_latest_codes(mover_codes)
        .filter("description IS NOT NULL")
        .selectExpr("code AS known_mover")
    )
    records = (
        repartition_to_cores(reports)
        .filter("plant_id IS NOT NULL")
        .join(
            broadcast_if_small(known_movers),
            col(_MOVER_COLUMN) == col("known_mover"),
            "left",
        )
        .select(
            *_RECORD_COLUMNS,
            *_CATEGORICAL_COLUMNS,
            col(CODE_COLUMNS["fuel"]).alias("fuel"),
            _positive_months(NET_GENERATION).alias("output"),
            _positive_months(ELECTRIC_FUEL).alias("heat"),
        )
    )
    heat_rate = array_median(
        expr("zip_with(heat, output, (mmbtu, mwh) -> mmbtu / mwh)")
    )
    return (
        records.withColumns(
            {
                "heat_rate": floor(log(_HEAT_RATE_BIN_RATIO, heat_rate)),
                "size": floor(log(_SIZE_BIN_RATIO, array_median(col("output")))),
            }
        )
        .drop("output", "heat")
        .distinct()
    )


def fit_mover_model(training: DataFrame) -> DataFrame:
    """Compute the ``score`` of each feature value for each ``mover``, as a log-likelihood scaled to an integer."""
    # Null bins and categorical values are not shifted, so they receive the row's full weight.
    smoothed = training.withColumn(
        "shift", expr(f"explode(sequence(-{_SMOOTHING_RADIUS}, {_SMOOTHING_RADIUS}))")
    ).withColumns(
        {
            "heat_rate": expr("try_add(heat_rate, shift)"),
            "size": expr("try_add(size, shift)"),
            "weight": expr(f"{_SMOOTHING_RADIUS} + 1 - abs(shift)"),
            "mover": col("known_mover"),
        }
    )
    counts = (
        _explode_features(smoothed, "mover", "weight")
        .groupBy(*_FEATURE_KEY, "mover")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = counts.filter("clue = 'prior'").selectExpr(
        "scope", "mover", "weight AS total"
    )
    log_likelihood = f"IF(clue = 'prior', ln(total / {_ROW_WEIGHT}), log1p(weight / total / {_UNSEEN_PROBABILITY}))"
    score = f"bigint({log_likelihood} * {_SCORE_SCALE}) AS score"
    return counts.join(totals, ["scope", "mover"]).selectExpr(
        *_FEATURE_KEY, "mover", score
    )


def predict_movers(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return the highest-scoring ``predicted_mover`` per row, using the fuel-specific model if there is one."""
    scores = (
        _explode_features(features, *_RECORD_COLUMNS)
        .join(broadcast_if_small(model), _FEATURE_KEY, "left")
        .groupBy(*_RECORD_COLUMNS, "scope", "mover")
        .agg(F.sum("score").alias("score"))
    )
    best_candidate = (
        "min(struct(scope = 'all', -score, mover)) FILTER (WHERE mover IS NOT NULL)"
    )
    return scores.groupBy(*_RECORD_COLUMNS).agg(
        expr(best_candidate)["mover"].alias("predicted_mover")
    )


def impute_movers(reports: DataFrame, mover_codes: DataFrame) -> DataFrame:
    """Predict the prime mover for records whose code does not decode and for all records of held-out plants."""
    features = materialize(build_mover_features(reports, mover_codes), "mover-clues")
    return predict_movers(
        features.filter(f"NOT ({TRAINING_CONDITION})"),
        fit_mover_model(features.filter(TRAINING_CONDITION)),
    )


def recover_series(
    reports: DataFrame, code_lookup: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Build series for records dropped only because their mover code did not decode, using the predicted code."""
    imputed_movers = predictions.filter("known_mover IS NULL").selectExpr(
        "record_id", f"predicted_mover AS {_MOVER_COLUMN}"
    )
    imputed_reports = reports.drop(_MOVER_COLUMN).join(
        materialize(imputed_movers, "guessed-movers"), "record_id"
    )
    return build_series(imputed_reports, code_lookup).select(*SERIES_COLUMNS)


def infer_prime_mover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the prime mover of report rows whose code is missing or unknown."""
    return impute_movers(
        load_current_rows(spark, data_dir), read_table(spark, data_dir, "mover_codes")
    )


def recovered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly values recovered by imputing prime movers. They are excluded from the published series."""
    reports, code_lookup = load_series_inputs(spark, data_dir)
    return recover_series(
        reports,
        code_lookup,
        impute_movers(reports, read_table(spark, data_dir, "mover_codes")),
    )


def _positive_months(metric: Metric) -> Column:
    return transform(
        transform(family_cells(metric.family), number),
        lambda value: when(value > 0, value),
    )


def _explode_features(features: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot to one row per feature and ``scope`` (the row's own fuel and all fuels)."""
    feature_columns = ["heat_rate", "size", *_CATEGORICAL_COLUMNS]
    stack_args = ", ".join(
        f"'{column}', coalesce(string({column}), '')" for column in feature_columns
    )
    scoped = features.withColumn(
        "scope", expr("explode(array('all', concat_ws(' ', 'fuel', fuel)))")
    )
    return scoped.selectExpr(
        *passthrough_columns,
        "scope",
        f"stack({len(feature_columns) + 1}, 'prior', '', {stack_args}) AS (clue, value)",
    )
