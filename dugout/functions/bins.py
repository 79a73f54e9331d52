"""Equal-width bin numbers computed by counting edges.

With ``m`` and ``M`` the minimum and maximum of a column and ``n`` intervals,
the edges are ``e[i] = i * ((M - m) / n) + m`` for ``i = 0..n-1`` and
``e[n] = M``, evaluated in double precision in exactly that form.  Counting
edges (rather than dividing by the width) reproduces histogram-style binning
bit for bit, including values that sit on an edge.  The count is found in
constant time: a division gives the candidate edge and the two neighbouring
edges are compared explicitly, which absorbs any rounding in the division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def edge(i: Column | int, lo: Column, hi: Column, n: int | Column) -> Column:
    """Edge ``e[i]``; ``e[n]`` is the maximum itself."""
    i = F.lit(i) if isinstance(i, int) else i
    n = F.lit(n) if isinstance(n, int) else n
    inner = i.cast("double") * ((hi - lo) / n.cast("double")) + lo
    return F.when(i >= n, hi).otherwise(inner)


def equal_width_edges(lo: float, hi: float, n: int) -> list[float]:
    """All edges ``e[0..n]`` as numbers."""
    return [i * ((hi - lo) / n) + lo for i in range(n)] + [hi]


def _count_edges(x: Column, lo: Column, hi: Column, n: Column, first: int, last: Column,
                 strict: bool) -> Column:
    """Number of edges ``e[first..last]`` that are ``<= x`` (or ``< x`` if strict)."""
    width = (hi - lo) / n.cast("double")

    def passes(i: Column) -> Column:
        e = edge(i, lo, hi, n)
        return (e < x) if strict else (e <= x)

    guess = F.when(width > 0, F.floor((x - lo) / width)).otherwise(F.lit(last)).cast("int")
    t = F.least(F.greatest(guess, F.lit(first)), last)
    up, mid, down = t + 1, t, t - 1
    return (F.when((up <= last) & passes(up), up - first + 1)
            .when(passes(mid), mid - first + 1)
            .when((down >= first) & passes(down), down - first + 1)
            .otherwise(F.greatest(down - first, F.lit(0))))


def left_closed_bin(x: Column, lo: Column, hi: Column, n: int | Column = 10) -> Column:
    """Number of edges ``e[0..n]`` that are ``<= x``: bins 1..n, the maximum in bin n+1.

    When ``M = m`` every edge equals the value, which lands in bin n+1.
    """
    n = F.lit(n) if isinstance(n, int) else n
    inner = _count_edges(x, lo, hi, n, 0, n - 1, strict=False)
    return F.when(x.isNotNull(), (inner + (hi <= x).cast("int")).cast("int"))


def right_closed_bin(x: Column, lo: Column, hi: Column, n: int = 10) -> Column:
    """Number of inner edges ``e[1..n-1]`` that are ``< x``: bins 0..n-1, right-closed."""
    nn = F.lit(n)
    return F.when(x.isNotNull(), _count_edges(x, lo, hi, nn, 1, nn - 1, strict=True).cast("int"))


def right_closed_edges(b: Column, lo: Column, hi: Column, n: int = 10) -> tuple[Column, Column]:
    """Reported ``(lower, upper)`` of right-closed bin ``b``.

    Bin 0 reports its lower edge lowered by 0.1% of the range, so the minimum
    lies strictly inside it.
    """
    lower = F.when(b == 0, lo - 0.001 * (hi - lo)).otherwise(edge(b, lo, hi, n))
    upper = edge(b + 1, lo, hi, n)
    return F.when(b.isNotNull(), lower), F.when(b.isNotNull(), upper)
