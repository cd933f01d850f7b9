"""A probability model for high-cardinality features, such as seller and buyer IDs.

Each feature is target-encoded: the model learns the outcome rate per value, smoothed towards the
base rate for rare values. A logistic regression then weights the features. The encodings are
stored as a table and joined in, so they do not need to fit on a single machine.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.expressions import assign, columns, quoted
from tillwatch.runtime import files
from tillwatch.runtime.scratch import staged

FOLDS = 5

# Smoothing strength: the number of pseudo-observations at the base rate added to each value.
PRIOR_EXAMPLES = 10
REGULARISATION = 0.001

_NULL_HASH = "xxhash64(NULL)"
_RATES_SCHEMA = "value bigint, effects array<double>, feature string"


@dataclass(frozen=True)
class RateModel:
    """A trained logistic regression over target-encoded features.

    Attributes:
        features: maps each feature to the comma-separated SQL expressions that define its value.
        rates_folder: path to the encoding table, which holds each value's effect on the log odds.
    """

    features: dict[str, str]
    weights: dict[str, float]
    intercept: float
    rates_folder: str

    @classmethod
    def train(
        cls, train_df: DataFrame, features: Mapping[str, str], model_dir: str
    ) -> RateModel:
        """Train on rows with a unique ``id`` and a boolean ``label``, and save to ``model_dir``.

        The regression is fitted on out-of-fold encodings to avoid target leakage. Otherwise it
        would overfit to a buyer's rate computed solely from the example's own label.
        """
        spark = train_df.sparkSession
        rates_folder = f"{files.qualify_path(spark, model_dir)}/rates-{uuid4().hex}"
        fold_expr = f"CAST(pmod(xxhash64(id), {FOLDS}) AS int)"
        hashed = train_df.select(
            *columns(
                label="CAST(label AS int)",
                fold=fold_expr,
                **_feature_key_exprs(features),
            )
        )
        with staged(hashed) as df:
            total, positives = df.selectExpr("count(*)", "count_if(label = 1)").first()
            base_rate = (positives + 1) / (total + 2)
            _fit_target_encoding(df, features, base_rate).write.parquet(
                rates_folder, partitionBy="feature"
            )
            weights, intercept = [0.0] * len(features), math.log(
                base_rate / (1 - base_rate)
            )
            if 0 < positives < total:
                encoded = _apply_target_encoding(
                    df, features, rates_folder, without_fold="fold"
                )
                weights, intercept = _fit_regression(encoded, features)
        model = cls(
            dict(features), dict(zip(features, weights)), intercept, rates_folder
        )
        files.create_text_file_atomically(
            spark, _model_path(model_dir), json.dumps(asdict(model), indent=1)
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RateModel | None:
        """Load the model from ``model_dir``, or return None if no training has completed there."""
        if not files.exists(spark, _model_path(model_dir)):
            return None
        return cls(**json.loads(files.read_text(spark, _model_path(model_dir))))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. Unseen feature values have no effect."""
        keyed = assign(df, **_feature_key_exprs(self.features))
        encoded = _apply_target_encoding(
            keyed, self.features, self.rates_folder, without_fold=str(FOLDS)
        )
        terms = (
            f"{weight!r}D * _effect_{feature}"
            for feature, weight in self.weights.items()
        )
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        return encoded.selectExpr(
            *df.columns, f"1 / (1 + exp(-({log_odds}))) AS {output_col}"
        )


def _model_path(model_dir: str) -> str:
    return f"{model_dir}/model.json"


def _feature_key_exprs(features: Mapping[str, str]) -> dict[str, str]:
    return {
        f"_key_{feature}": f"xxhash64({expr})" for feature, expr in features.items()
    }


def _fit_target_encoding(
    df: DataFrame, features: Mapping[str, str], base_rate: float
) -> DataFrame:
    """Compute each value's log-odds effects: one per held-out fold, then one over all folds."""
    stack_args = ", ".join(f"{quoted(feature)}, _key_{feature}" for feature in features)
    stack_expr = f"stack({len(features)}, {stack_args}) AS (feature, value)"
    effects = ", ".join(
        f"ln(1 + count_if(fold != {fold} AND label = 1) / {PRIOR_EXAMPLES * base_rate!r}D)"
        f" - ln(1 + count_if(fold != {fold} AND label = 0) / {PRIOR_EXAMPLES * (1 - base_rate)!r}D)"
        for fold in range(FOLDS + 1)
    )
    grouped = df.selectExpr("label", "fold", stack_expr).groupBy("feature", "value")
    return grouped.agg(*columns(effects=f"array({effects})"))


def _apply_target_encoding(
    df: DataFrame, features: Mapping[str, str], rates_folder: str, without_fold: str
) -> DataFrame:
    """Join in the encodings from files, so Spark can broadcast small ones or split skewed keys.

    A feature such as the discount code may be mostly null. Each feature's null encoding is
    collected up front, and null rows get salted join keys that match nothing, to avoid skew.
    """
    rates = df.sparkSession.read.schema(_RATES_SCHEMA).parquet(rates_folder)
    null_effects = dict(
        rates.filter(f"value = {_NULL_HASH}").select("feature", "effects").collect()
    )
    salted_key = f"xxhash64({', '.join(_feature_key_exprs(features))})"
    for feature in features:
        feature_rates = rates.filter(f"feature = {quoted(feature)}").selectExpr(
            "value AS _value", "effects"
        )
        is_null = f"_key_{feature} = {_NULL_HASH}"
        keyed = assign(df, _value=f"IF({is_null}, {salted_key}, _key_{feature})")
        null_effects_sql = ", ".join(
            f"{effect!r}D" for effect in null_effects.get(feature, [0.0] * (FOLDS + 1))
        )
        effect = f"coalesce(IF({is_null}, array({null_effects_sql}), effects)[{without_fold}], 0)"
        joined = keyed.join(feature_rates, "_value", "left")
        df = joined.selectExpr(*df.columns, f"{effect} AS _effect_{feature}")
    return df


def _fit_regression(
    df: DataFrame, features: Mapping[str, str]
) -> tuple[list[float], float]:
    effects = F.array(*(f"_effect_{feature}" for feature in features))
    regression = LogisticRegression(regParam=REGULARISATION)
    with staged(df.select("label", effects.alias("effects"))) as train_df:
        model = regression.fit(
            train_df.withColumn("features", array_to_vector("effects"))
        )
    return model.coefficients.toArray().tolist(), model.intercept
