"""Checks on embedding vectors, written without lambdas so that they stay in generated code."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.schemas import DIMENSIONS


def get_vector_error(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Why an index would refuse the vector, or null if it is valid."""
    # The search for NaN gives true if there is one and null if the array holds a null.
    only_numbers = F.array_contains(vector, F.lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    finite = (
        only_numbers
        & (F.array_max(vector) < math.inf)
        & (F.array_min(vector) > -math.inf)
    )
    return (
        F.when(vector.isNull(), "no_vector")
        .when(F.size(vector) != dimensions, "bad_dimension")
        .when(~finite, "not_finite")
    )


def is_nonzero_vector(vector: Column) -> Column:
    """Whether a valid vector is not all zero, so that it has a cosine with others."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def is_searchable_vector(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether the vector is valid and has a direction."""
    return get_vector_error(vector, dimensions).isNull() & is_nonzero_vector(vector)
