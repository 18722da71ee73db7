"""Linear regression model for quantity sold: training, persistence and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from tillroll.ingest.sheets import ACCEPTED, load_sheets
from tillroll.models.observations import (
    DEFAULT_SEED,
    FEATURES,
    LABEL,
    drop_incomplete,
    build_day_index,
    is_held_out,
    label_and_features,
    with_day_index,
)
from tillroll.operators.least_squares import linear_combination
from tillroll.runtime import new_scratch_path
from tillroll.sources.files import Folder
from tillroll.sources.tables import read_demand_history, read_demand_sheets


@dataclass(frozen=True)
class QuantityModel:
    """A day index and the regression fitted with it. `regression` is None if the training set was empty."""

    days: DataFrame
    regression: PipelineModel | None

    @classmethod
    def train(cls, observations: DataFrame, day_index: DataFrame) -> Self:
        """Fit ordinary least squares on complete observations, with an intercept and no regularization."""
        if observations.isEmpty():
            return cls(day_index, None)
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        # With collinear features Spark solves the normal equations iteratively; tol and maxIter keep that exact.
        regression = LinearRegression(
            labelCol=LABEL, solver="normal", tol=0.0, maxIter=1_000
        )
        return cls(
            day_index,
            Pipeline(stages=[assembler, regression]).fit(
                with_day_index(observations, day_index)
            ),
        )

    def save(self, path: str) -> None:
        self.days.write.parquet(f"{path}/days")
        if self.regression:
            self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        regression = (
            PipelineModel.load(f"{path}/regression")
            if Folder(spark, path).holds("regression")
            else None
        )
        return cls(
            spark.read.schema("Day string, DayVal double").parquet(f"{path}/days"),
            regression,
        )

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add `DayVal` and `prediction`; the latter is null if a feature is missing or the day is unknown."""
        return with_day_index(observations, self.days).withColumn(
            "prediction", self._prediction()
        )

    def _prediction(self) -> Column:
        # A column expression propagates nulls, whereas VectorAssembler would fail on them.
        if not self.regression:
            return lit(None).cast("double")
        linear_model = self.regression.stages[-1]
        return linear_combination(
            linear_model.intercept, dict(zip(FEATURES, linear_model.coefficients))
        )


def predict_holdout(
    observations: DataFrame,
    key_columns: Sequence[str],
    seed: int = DEFAULT_SEED,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Split complete observations 90/10 by a hash of `key_columns`, train on the 90% and predict the holdout."""
    split_df = observations.withColumn("held_out", is_held_out(key_columns, seed))
    model = QuantityModel.train(
        split_df.filter("NOT held_out"), build_day_index(split_df)
    )
    prediction = when(col("held_out"), col("prediction")).alias("prediction")
    return model.predict(split_df).select(
        *key_columns, *carried, *label_and_features(), "held_out", prediction
    )


def predict_from_sheets(
    sheets: DataFrame, target: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Load CSV sheets into `target` and run `predict_holdout` on the accepted rows."""
    accepted = load_sheets(sheets, target).filter(col("status") == ACCEPTED)
    return predict_holdout(accepted, ["sheet_id", "line_no"], seed, carried=["site_id"])


def score_unlabeled(observations: DataFrame, model: QuantityModel) -> DataFrame:
    """Score observations with a null label. `status` gives the reason when a row cannot be scored."""
    is_incomplete = expr(
        "Discount IS NULL OR TotCustCount IS NULL OR Day IS NULL OR IndoorCustCount IS NULL"
    )
    status = (
        when(is_incomplete, "missing_feature")
        .when(isnull("DayVal"), "unseen_day")
        .otherwise("scored")
    )
    return model.predict(observations.filter(isnull(LABEL))).withColumn(
        "status", status
    )


def quantity_regression_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full training pipeline: read the sheets, index weekdays, split 90/10, fit and predict the holdout."""
    sheets = read_demand_sheets(spark, data_dir)
    return predict_from_sheets(
        sheets, target or new_scratch_path(spark, "sheets"), seed
    ).drop("site_id")


def quantity_model_scoring(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train, save and reload the model, then write its predictions for unlabeled observations."""
    target = target or new_scratch_path(spark, "scoring")
    history = read_demand_history(spark, data_dir)
    train_df = drop_incomplete(history)
    QuantityModel.train(train_df, build_day_index(train_df)).save(f"{target}/model")

    scored = score_unlabeled(history, QuantityModel.load(spark, f"{target}/model"))
    predictions = scored.select("row_id", "site_id", "status", "prediction")
    predictions.write.parquet(f"{target}/predictions")
    return spark.read.schema(predictions.schema).parquet(f"{target}/predictions")
