"""Vector predicates and distances as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vec: Column) -> Column:
    """True when no element is null, NaN or infinite (null for a null array)."""
    return F.forall(
        vec,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != F.lit(float("inf"))),
    )


def usable_vector(model: Column, embedding: Column, dims: Column, want_model: str | None = None) -> Column:
    """A stored vector search can use: model set, embedding present, as long as dims, finite."""
    ok = model.isNotNull() & embedding.isNotNull() & (F.size(embedding) == dims) & all_finite(embedding)
    if want_model is not None:
        ok = ok & (model == F.lit(want_model))
    return F.coalesce(ok, F.lit(False))


def vector_digest(model: Column, vec: Column) -> Column:
    """128 bits that stand for a model's vector where rows are only matched by it: hashes of its numbers in either order."""
    n = F.size(vec)
    return F.struct(F.xxhash64(model, n, vec).alias("a"), F.xxhash64(F.reverse(vec), n, model).alias("b"))


def l2_distance(a: Column, b: Column) -> Column:
    """Euclidean distance in double; null when the lengths differ."""
    sq = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.when(F.size(a) == F.size(b), F.sqrt(F.aggregate(sq, F.lit(0.0), lambda s, x: s + x)))


def dot(a: Column, b: Column) -> Column:
    prod = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prod, F.lit(0.0), lambda s, x: s + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))


def cosine_distance(a: Column, b: Column) -> Column:
    """1 - cosine similarity in double; null for a zero vector or unequal lengths."""
    return F.when(F.size(a) == F.size(b), F.lit(1.0) - F.try_divide(dot(a, b), norm(a) * norm(b)))
