"""Column expressions for embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null with no null, NaN or infinite components. Spark orders NaN above infinity."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )


def to_integers(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(``scale`` * x). Return null if the vector is not finite."""
    return F.when(
        is_finite(vector),
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def inner_product(left: Column | str, right: Column | str) -> Column:
    """Return the inner product of two integer vectors, zero-padding the shorter one."""
    products = F.zip_with(left, right, lambda x, y: F.coalesce(x * y, F.lit(0)))
    return F.aggregate(
        products, F.lit(0).cast("bigint"), lambda acc, product: acc + product
    )
