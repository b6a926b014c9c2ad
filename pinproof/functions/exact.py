"""Robust geometric predicates (Shewchuk, Discrete Comput. Geom. 18, 1997).

A product of two doubles can be represented exactly as a sum of two doubles, and a sum of doubles as
an *expansion*, a list of doubles with non-overlapping bits. Exact arithmetic is slow, so it is used
only when the floating-point result is smaller than its error bound. Signs are exact for all inputs
that are zero or between 1e-130 and 1e150 in magnitude.
"""

from collections.abc import Sequence

from pinproof.functions.sql import let_sql

# Veltkamp multiplier for splitting a double into two 26-bit halves.
_SPLITTER = 2**27 + 1
# Rounding error bound for a 2 x 2 determinant of differences, relative to its two products.
_DETERMINANT_ERROR = (3 + 16 * 2.0**-53) * 2.0**-53


def orientation_sql(edge: str, x: str, y: str) -> str:
    """Return 1 if the point is right of the edge's line, -1 if left, and 0 if exactly collinear."""
    x1, y1, x2, y2 = (f"{edge}.{name}" for name in ("x1", "y1", "x2", "y2"))
    left = f"({x} - {x1}) * ({y2} - {y1})"
    right = f"({x2} - {x1}) * ({y} - {y1})"
    is_sign_reliable = (
        f"abs({left} - {right}) >= {_DETERMINANT_ERROR}D * abs({left} + {right})"
    )
    exact_sign = dot_product_sign_sql(
        (x, f"-{x}", x1, f"-{x1}", x2, f"-{x2}"), (y2, y1, y, y2, y1, y)
    )
    return f"IF({is_sign_reliable}, sign({left} - {right}), {exact_sign})"


def dot_product_sign_sql(left: Sequence[str], right: Sequence[str]) -> str:
    """Compute the exact sign of the dot product of two vectors."""
    error = "a.low * b.low - (a.all * b.all - a.high * b.high - a.low * b.high - a.high * b.low)"
    terms = f"""flatten(zip_with({_veltkamp_split_sql(left)}, {_veltkamp_split_sql(right)},
                                 (a, b) -> array({error}, a.all * b.all)))"""
    # Grow-Expansion: components are stored largest first, but each term is added smallest first.
    roundoff = "(done[0] - (total - (total - done[0]))) + (next - (total - done[0]))"
    components = f"array(total, {roundoff}) || slice(done, 2, size(done))"
    two_sum = let_sql("total", "done[0] + next", components)
    expanded = f"aggregate(reverse(expansion), array(term), (done, next) -> {two_sum})"
    nonzero = f"aggregate({terms}, array(0D), (expansion, term) -> filter({expanded}, v -> v != 0D))"
    return f"sign(coalesce(get({nonzero}, 0), 0D))"


def _veltkamp_split_sql(factors: Sequence[str]) -> str:
    high = f"({_SPLITTER}D * v - ({_SPLITTER}D * v - v))"
    halves = f"named_struct('all', v, 'high', {high}, 'low', v - {high})"
    return f"transform(array({', '.join(factors)}), v -> {halves})"
