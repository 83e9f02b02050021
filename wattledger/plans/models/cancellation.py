"""Predict a planned generator's cancellation probability using logistic regression on its reporting history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, expr, lit, zeroifnull

from wattledger.functions.months import month_diff
from wattledger.plans.fleet.projects import with_planned_start
from wattledger.plans.inventory.reports import GENERATOR_KEY, load_listings
from wattledger.workspace import materialize

SCORING_MONTH = date(2024, 1, 1)

# Hold out whole plants to avoid leakage, because generators in the same project share an outcome.
HOLDOUT_CONDITION = "plant_id % 3 = 0"

_CATEGORICAL_COLUMNS = ["status", "technology", "sector"]
_NUM_HASH_FEATURES = 1024
_REG_PARAM = 0.1


def build_project_dataset(listings: DataFrame, month: date) -> DataFrame:
    """Build point-in-time features for generators planned in ``month``, labelled ``canceled`` if canceled later."""
    as_of_condition = f"report_date <= DATE '{month}'"
    listing_sql = f"struct(stage, capacity_mw, {', '.join(_CATEGORICAL_COLUMNS)})"
    projects = (
        with_planned_start(listings)
        .groupBy(*GENERATOR_KEY)
        .agg(
            expr(
                f"max({listing_sql}) FILTER (WHERE report_date = DATE '{month}') AS listing"
            ),
            expr(
                f"min_by(plan, report_date) FILTER (WHERE {as_of_condition} AND plan IS NOT NULL) AS first_plan"
            ),
            expr(
                f"max_by(plan, report_date) FILTER (WHERE {as_of_condition} AND plan IS NOT NULL) AS last_plan"
            ),
            expr(f"count_if({as_of_condition} AND revised) AS revisions"),
            expr(f"any(NOT {as_of_condition} AND stage = 'canceled') AS canceled"),
        )
    )
    return projects.filter("listing.stage = 'planned'").select(
        *GENERATOR_KEY,
        "listing.*",
        "revisions",
        "canceled",
        month_diff(lit(month), "last_plan").alias("lead_months"),
        month_diff("first_plan", "last_plan").alias("slip_months"),
        expr(HOLDOUT_CONDITION).alias("held_out"),
    )


def score_projects(projects: DataFrame) -> DataFrame:
    """Train on the projects that are not ``held_out`` and predict a ``risk`` for every project.

    Falls back to the smoothed base rate if the training set does not contain both classes.
    """
    examples = materialize(
        _with_features(projects).select(
            *GENERATOR_KEY, "canceled", "held_out", "features"
        ),
        "projects",
    )
    training_set = examples.filter("NOT held_out").withColumn(
        "label", col("canceled").cast("double")
    )
    total_count, canceled_count = training_set.selectExpr(
        "count(*)", "count_if(canceled)"
    ).first()
    if 0 < canceled_count < total_count:
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(training_set)
        predictions = model.transform(examples).withColumn(
            "risk", F.round(vector_to_array(col("probability"))[1], 6)
        )
    else:
        predictions = examples.withColumn(
            "risk", lit((canceled_count + 1) / (total_count + 2))
        )
    return predictions.select(*GENERATOR_KEY, "canceled", "held_out", "risk")


def cancellation_risk(
    spark: SparkSession, data_dir: str, month: date = SCORING_MONTH
) -> DataFrame:
    """Predict the cancellation probability of each generator listed as planned in ``month``."""
    return score_projects(build_project_dataset(load_listings(spark, data_dir), month))


def _with_features(projects: DataFrame) -> DataFrame:
    # The asinh transform limits the influence of outliers such as a mistyped year or capacity.
    scales = {"capacity_mw": 50, "lead_months": 12, "slip_months": 6, "revisions": 1}
    scaled = projects.withColumns(
        {name: asinh(zeroifnull(name) / scale) for name, scale in scales.items()}
    )
    hashed = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        outputCol="categories",
        numFeatures=_NUM_HASH_FEATURES,
    ).transform(scaled)
    return VectorAssembler(
        inputCols=["categories", *scales], outputCol="features"
    ).transform(hashed)
