"""Approximate aggregations using bounded-size sketches, for when an exact result is not worth the shuffle cost."""
