"""Logistic regression over named feature expressions, shared by the binary classifiers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.sources.scratch import materialize

REGULARISATION = 0.001
MAX_ITERATIONS = 20


@dataclass(frozen=True, eq=False)
class Classifier:
    """A binary classifier saved in `folder`. Features are numeric or boolean; nulls become 0."""

    features: Mapping[str, Column]
    folder: str

    def train(self, training_df: DataFrame, label_col: str) -> None:
        """Fit the model to the boolean `label_col` and save it to `folder`, which must not exist.

        Duplicate examples are aggregated into one weighted row, so with quantized features the
        optimiser's input stays bounded as the data grows. One all-zero example per class acts as
        a weak prior, which keeps the fit finite if the training set is homogeneous or empty.
        """
        counts_df = (
            training_df.select(
                *self._values(), F.col(label_col).cast("double").alias("label")
            )
            .groupBy(*self.features, "label")
            .agg(F.count("*").alias("weight"))
        )
        prior_df = training_df.sparkSession.sql(
            "VALUES (0D, 1L), (1D, 1L) AS prior(label, weight)"
        )
        weighted_df = materialize(
            counts_df.unionByName(prior_df, allowMissingColumns=True).fillna(0.0)
        )
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        estimator = LogisticRegression(
            weightCol="weight", regParam=REGULARISATION, maxIter=MAX_ITERATIONS
        )
        estimator.fit(assembler.transform(weighted_df)).save(self.folder)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with the positive-class probability predicted by the saved model.

        The model is evaluated as a column expression to avoid building a feature vector per row.
        """
        model = LogisticRegressionModel.load(self.folder)
        terms = (
            feature * float(coef)
            for feature, coef in zip(self._values(), model.coefficients)
        )
        return df.withColumn(
            output_col, 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
        )

    def _values(self) -> list[Column]:
        return [
            F.coalesce(feature.cast("double"), F.lit(0.0)).alias(name)
            for name, feature in self.features.items()
        ]
