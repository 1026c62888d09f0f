"""Column expressions for linear models over ``array<double>`` features.

Everything here is a built-in Spark expression, so scoring stays inside the
JVM and whole-stage code generation.  The arithmetic order is fixed: the dot
product is summed left to right starting from 0.0, exactly as the trainer
sums it, so that Spark, the Python training kernel and SQL engines agree to
the last bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WIDTH = 7
DEFAULT_LEARNING_RATE = 0.001
DEFAULT_INIT_WEIGHT = 0.001


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def margin(features: Column | str, weights: Column | str | Sequence[float], width: int) -> Column:
    """``0.0 + f[0]*w[0] + f[1]*w[1] + ...`` added left to right.

    ``weights`` is either a column holding an array or a list of floats that
    becomes literals.  The sum is unrolled over ``width`` so that it compiles
    to plain generated code rather than an interpreted higher-order function.
    """
    f = _col(features)
    if isinstance(weights, (list, tuple)):
        if len(weights) != width:
            raise ValueError(f"expected {width} weights, got {len(weights)}")
        terms = [f[i] * F.lit(float(w)) for i, w in enumerate(weights)]
    else:
        w = _col(weights)
        terms = [f[i] * w[i] for i in range(width)]
    total = F.lit(0.0)
    for t in terms:
        total = total + t
    return total


def prediction(margin_col: Column | str) -> Column:
    """+1.0 when the margin is at least 0 (so a zero margin predicts +1), else -1.0.

    A NaN margin predicts -1.0, as an IEEE comparison with NaN is false.
    """
    m = _col(margin_col)
    return F.when((m >= F.lit(0.0)) & ~F.isnan(m), F.lit(1.0)).otherwise(F.lit(-1.0))


def zero_one_error(label: Column | str, prediction_col: Column | str) -> Column:
    """``|label - prediction| / 2``: 0.0 when right and 1.0 when wrong."""
    return F.abs(_col(label) - _col(prediction_col)) / F.lit(2.0)


def error_pct(n: Column | str, mistakes: Column | str) -> Column:
    """``100.0 / n * mistakes``, dividing first, in double precision.

    A logged count of zero rows gives null rather than failing the query.
    """
    return F.try_divide(F.lit(100.0), _col(n).cast("double")) * _col(mistakes).cast("double")


def all_finite(arr: Column | str) -> Column:
    """True when every element of the array is non-null and finite."""
    return F.forall(
        _col(arr),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )


def example_problem(features: Column | str, label: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """First failing validity rule of a typed example, or null when usable.

    Rules in order: null_features, wrong_width, null_value, not_finite,
    null_label, bad_label.
    """
    f = _col(features)
    lab = _col(label)
    return (
        F.when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != F.lit(width), F.lit("wrong_width"))
        .when(F.exists(f, lambda x: x.isNull()), F.lit("null_value"))
        .when(
            F.exists(f, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))),
            F.lit("not_finite"),
        )
        .when(lab.isNull(), F.lit("null_label"))
        .when(~lab.isin(-1.0, 1.0), F.lit("bad_label"))
    )


def features_from_vector(vector: Column | str) -> Column:
    """``array<double>`` features from an ML vector column (dense or sparse), for callers using MLlib types."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(_col(vector), "float64")
