"""Predict each symbol's type from its name tokens and trading features.

The model is naive Bayes, so it consists only of counts. Subtracting a labelled symbol's own contribution from
the counts gives exactly the model trained without it, so one pass yields a leave-one-out prediction for every label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.skew import lookup_join
from closebook.schema import FUND_SOURCE, UNKNOWN_TYPE
from closebook.scratch import materialize

TYPES = range(UNKNOWN_TYPE)
_SMOOTHING = 0.5

# The logarithm of zero or less is null, which excludes flat and invalid bars from the means.
_LOG_RANGE = "avg(ln(ln(high) - ln(low)))"
# Each feature is floored to an integer, so its scale factor sets the bin width.
_FEATURE_EXPRS = {
    "no_volume": "avg(int(coalesce(volume, 0) = 0)) + 0.5",
    "one_price": "avg(int(high = low)) + 0.5",
    "open_interest": "max(int(open_int > 0))",
    "fund_feed": f"max(int(source_id <=> {FUND_SOURCE}))",
    "range": f"{_LOG_RANGE} * 3",
    "coarse_range": f"{_LOG_RANGE} * 1.25",
    "volume": "avg(ln(double(volume)))",
}


def predict_types(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the ``known_type``, ``predicted_type`` and prediction ``confidence`` of each symbol that has bars."""
    features = materialize(_describe(symbols, bars))
    class_counts = dict(
        features.filter("known_type IS NOT NULL")
        .groupBy("known_type")
        .count()
        .collect()
    )
    tokens = features.selectExpr("symbol_id", "known_type", "explode(tokens) AS token")
    token_counts = (
        tokens.filter("known_type IS NOT NULL")
        .groupBy("token")
        .agg(
            *[
                F.expr(f"count_if(known_type = {label}) AS seen_{label}")
                for label in TYPES
            ]
        )
    )

    loo_token_counts = {
        label: f"(seen_{label} - int(known_type <=> {label}))" for label in TYPES
    }
    loo_class_counts = {
        label: f"({class_counts.get(label, 0)} - int(known_type <=> {label}))"
        for label in TYPES
    }
    # Smooth each token's per-class rate toward its overall rate. Tokens that no other labelled symbol has are ignored.
    overall_rate = f"try_divide(nullif({' + '.join(loo_token_counts.values())}, 0), {' + '.join(loo_class_counts.values())})"
    likelihoods = {
        label: f"({loo_token_counts[label]} + {_SMOOTHING} * {overall_rate}) / ({loo_class_counts[label]} + {_SMOOTHING})"
        for label in TYPES
    }
    # A class with no other labelled symbols has a null score. Rounding keeps summation order from breaking ties.
    scores = ", ".join(
        f"round(ln({loo_class_counts[label]}) + coalesce(sum(ln({likelihoods[label]})), 0), 9)"
        for label in TYPES
    )
    return (
        lookup_join(tokens, token_counts, "token", spread_by="symbol_id", how="left")
        .groupBy("symbol_id", "known_type")
        .agg(F.expr(f"array({scores}) AS scores"))
        .withColumn("best", F.array_max("scores"))
        .selectExpr(
            "symbol_id",
            "known_type",
            "coalesce(array_position(scores, best) - 1, 0) AS predicted_type",
            f"if(best IS NULL, 1 / {len(TYPES)}, "
            "1 / aggregate(array_compact(scores), 0d, (odds, score) -> odds + exp(score - best))) AS confidence",
        )
    )


def evaluate_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of labelled symbols, the accuracy and the majority-class baseline."""
    per_type = (
        predictions.filter("known_type IS NOT NULL")
        .groupBy("known_type")
        .agg(
            F.count("*").alias("size"),
            F.expr("count_if(predicted_type = known_type) AS hits"),
        )
    )
    return per_type.selectExpr(
        "coalesce(sum(size), 0) AS labels",
        "sum(hits) / sum(size) AS accuracy",
        "max(size) / sum(size) AS commonest_share",
    )


def _describe(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    feature_tokens = ", ".join(
        f"concat('{name}=', floor({expr}))" for name, expr in _FEATURE_EXPRS.items()
    )
    name_tokens = r"regexp_extract_all(upper(coalesce(name, '')), r'\p{L}+', 0)"
    return (
        bars.groupBy("symbol_id")
        .agg(F.expr(f"array_compact(array({feature_tokens})) AS traits"))
        .join(symbols, "symbol_id")
        .selectExpr(
            "symbol_id",
            f"if(type_id BETWEEN {TYPES[0]} AND {TYPES[-1]}, type_id, NULL) AS known_type",
            f"array_union(traits, {name_tokens}) AS tokens",
        )
    )
