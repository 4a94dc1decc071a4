"""Mean imputation and one-hot encoding, fitted on the training data only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import or_else


@dataclass(frozen=True)
class FeatureEncoder:
    """Imputes numeric columns and one-hot encodes categorical columns.

    Each category seen in training gets its own sparse feature; null and unseen values share one.
    """

    fill_values: Mapping[str, float]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def learn(
        cls, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> Self:
        # Round the means so that floating-point summation order cannot change a fill value.
        means = [
            F.round(F.avg(F.col(name).cast("double")), 6).alias(name)
            for name in numeric
        ]
        fill_values = train.agg(*means).fillna(0.0).first().asDict()

        index_columns = [f"{name}_index" for name in categorical]
        indexer = StringIndexer(inputCols=list(categorical), outputCols=index_columns)
        categories = zip(
            categorical, indexer.fit(train).labelsArray if categorical else []
        )
        return cls(fill_values, {name: values for name, values in categories if values})

    @property
    def features(self) -> list[str]:
        return [*self.fill_values, *(f"{name}_one_hot" for name in self.categories)]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the `features` columns. Rows with missing values are never dropped."""
        df = df.withColumns(
            {
                name: or_else(F.col(name).cast("double"), value)
                for name, value in self.fill_values.items()
            }
        )
        for name, values in self.categories.items():
            index_column = f"{name}_index"
            df = StringIndexerModel.from_labels(
                list(values), name, index_column, "keep"
            ).transform(df)
            # The encoder gets its vector size from the index column's metadata and scans no rows.
            encoder = OneHotEncoder(
                inputCol=index_column, outputCol=f"{name}_one_hot", dropLast=False
            )
            df = encoder.fit(df).transform(df).drop(index_column)
        return df
