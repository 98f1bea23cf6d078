"""Connected components of links, as the library has them."""

from polarity.operators.graph import components

__all__ = ["components"]
