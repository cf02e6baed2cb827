"""Top-k maximum inner product search without a cross join of queries and candidates.

Candidates are recursively bisected along the queries' principal axes: first into regions that fit in a task, then
into cells, then into leaves of about eight vectors. Each node has an upper bound on its score for a query.
A query first searches its most promising node to get a lower bound on its top-k scores, then searches only nodes
whose upper bound reaches that lower bound. The result is exact. Approximate search uses reduced upper bounds.

A single region whose measured size is small enough is broadcast and searched in the query partitions. Otherwise
queries are shuffled to the regions they search. The choice of strategy never affects results.

The bounding box of a whole region prunes few queries. Candidates that span several regions are therefore partitioned
into shells by distance from the centre, if a sample shows that this distance prunes most candidates. This holds for
the factors of a trained model, but rarely for vectors of equal norm.
"""

from shelfrank.operators.vector_search.search import (
    DEFAULT_RECALL,
    EXACT,
    SearchLimits,
    most_similar,
    ranked_rows,
    top_matches,
    unit_vectors,
)

__all__ = [
    "DEFAULT_RECALL",
    "EXACT",
    "SearchLimits",
    "most_similar",
    "ranked_rows",
    "top_matches",
    "unit_vectors",
]
