"""Vector arithmetic on array columns, always in double precision."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round scores before ranking so that floating-point summation order cannot affect tie-breaking.
SCORE_DECIMALS = 6


def dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product of two array columns of length ``dim``.

    The sum is unrolled to use Spark's codegen; higher-order function lambdas are interpreted.
    """
    terms = [f"double({left}[{i}]) * {right}[{i}]" for i in range(dim)]
    return F.expr(" + ".join(terms) or "double(null)")


def norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def is_nonzero(vector: Column) -> Column:
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length, so that dot products equal cosine similarities."""
    return F.zip_with(
        vector, F.array_repeat(norm(vector), F.size(vector)), F.try_divide
    )


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def add(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def euclidean_distance(left: Column, right: Column) -> Column:
    return norm(F.zip_with(left, right, lambda a, b: a - b))


def aggregate_elementwise(
    agg_func: Callable[[Column], Column], name: str, dim: int
) -> Column:
    """Apply an aggregate such as ``avg`` to each dimension. Spark runs partial aggregation before the shuffle."""
    return F.array(*[agg_func(F.col(name)[i]) for i in range(dim)]).cast(
        "array<double>"
    )


def rounded_score(score: Column) -> Column:
    return F.round(score, SCORE_DECIMALS)
