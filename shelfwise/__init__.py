"""Retail assortment analytics on Spark.

From order lines, stock, catalogue, product views and buyer lines (or from
landed storefront payloads) the package ranks products by contribution
margin, finds discontinuation candidates, flags slow-moving stock, detects
products that share their buyers, scores new launches against their peers
and suggests bundles.  The findings are folded into one prioritized action
feed and a red, yellow or green status per SKU.

Every operator is a function from DataFrames (and a :class:`Params`) to a
lazy DataFrame built from Spark's own expressions, so Catalyst plans the
whole job and pushes filters and column pruning down to the scans.
"""

from shelfwise.params import Params

__all__ = ["Params"]
