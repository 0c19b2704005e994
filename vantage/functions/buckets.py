"""Bucket numbers under sorted boundaries, as a native column expression."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_boundaries(values: Iterable[float | int | None], kind: str = "") -> list[float]:
    """Sort boundary values and check them: none, a null, a NaN or a repeat is an error."""
    vals = list(values)
    label = f" of kind {kind!r}" if kind else ""
    if not vals:
        raise ValueError(f"no bucket boundaries{label}")
    if any(v is None for v in vals):
        raise ValueError(f"a bucket boundary{label} is null")
    out = sorted(float(v) for v in vals)
    if any(math.isnan(v) for v in out):
        raise ValueError(f"a bucket boundary{label} is NaN")
    for a, b in zip(out, out[1:]):
        if a == b:
            raise ValueError(f"bucket boundary {a}{label} is repeated")
    return out


def _tree(x: Column, bounds: Sequence[float], lo: int, hi: int) -> Column:
    # The bucket lies in [lo, hi]; split on the boundary that starts bucket mid.
    if lo == hi:
        return F.lit(float(lo))
    mid = (lo + hi + 1) // 2
    return F.when(x >= F.lit(bounds[mid - 1]), _tree(x, bounds, mid, hi)).otherwise(
        _tree(x, bounds, lo, mid - 1)
    )


def bucket_number(x: Column | str, boundaries: Sequence[float]) -> Column:
    """The number of boundaries ``<= x`` (0 to n) as a double.

    A value on a boundary goes to the upper bucket, -inf to 0 and +inf to n.
    A null input gives null; a NaN input raises an error when evaluated.
    ``boundaries`` must be sorted and free of repeats (see ``sorted_boundaries``).
    The expression is a balanced CASE tree, so a row costs log2(n) comparisons
    and the whole expression stays inside generated code.
    """
    x = F.col(x) if isinstance(x, str) else x
    bounds = list(boundaries)
    if list(bounds) != sorted_boundaries(bounds):
        raise ValueError("boundaries must be sorted and distinct")
    return F.when(
        F.isnan(x), F.raise_error(F.lit("NaN cannot be put in a bucket"))
    ).otherwise(F.when(x.isNotNull(), _tree(x.cast("double"), bounds, 0, len(bounds))))
