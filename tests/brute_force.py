"""Brute-force reference implementations used to verify the distributed numerical code."""

from collections import defaultdict
from collections.abc import Collection, Iterable

import numpy as np

Vectors = dict[int, np.ndarray]


def top_k_matches(
    queries: Vectors, candidates: Vectors, k: int, excluded_pairs: Collection = ()
) -> list[tuple]:
    """Score every pair and return the top ``k`` matches per query as (query, rank, match, score) tuples."""
    ids = np.array(sorted(candidates))
    matrix = np.array([candidates[candidate_id] for candidate_id in ids])
    matches = []
    for query_id, vector in sorted(queries.items()):
        scores = np.round(matrix @ vector, 6)
        ranked_indices = [
            i
            for i in np.argsort(-scores, kind="stable")
            if (query_id, ids[i]) not in excluded_pairs
        ]
        matches += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(ranked_indices[:k], 1)
        ]
    return matches


def normalize_vectors(vectors: Vectors) -> Vectors:
    return {
        vector_id: vector / np.linalg.norm(vector)
        for vector_id, vector in vectors.items()
        if vector.any()
    }


def nearest_neighbours(vectors: Vectors, k: int) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors)
    return top_k_matches(
        unit_vectors,
        unit_vectors,
        k,
        {(vector_id, vector_id) for vector_id in unit_vectors},
    )


def solve_ridge(
    ratings: Iterable[tuple],
    fixed_vectors: Vectors,
    reg: float = 0.1,
    priors: Vectors | None = None,
) -> Vectors:
    """Fit each entity's vector by ridge regression on (entity ID, fixed vector ID, rating) triples."""
    grouped = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        if fixed_id in fixed_vectors:
            grouped[entity_id].append((fixed_vectors[fixed_id], rating))
    solutions = {}
    for entity_id, observations in grouped.items():
        x, y = (np.array(column) for column in zip(*observations))
        prior = (priors or {}).get(entity_id, np.zeros(x.shape[1]))
        solutions[entity_id] = prior + np.linalg.solve(
            x.T @ x + reg * len(y) * np.eye(x.shape[1]), x.T @ (y - x @ prior)
        )
    return solutions


def rmse(ratings: Iterable[tuple], users: Vectors, products: Vectors) -> float:
    errors = [
        users[u] @ products[p] - rating
        for u, p, rating in ratings
        if u in users and p in products
    ]
    return float(np.sqrt(np.mean(np.square(errors))))


def group_users_by_product(pairs: Iterable[tuple]) -> dict[int, set]:
    users_by_product = defaultdict(set)
    for user, product in pairs:
        users_by_product[product].add(user)
    return users_by_product


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-9
) -> None:
    assert actual.keys() == expected.keys()
    for vector_id, vector in expected.items():
        assert (
            np.linalg.norm(actual[vector_id] - vector)
            <= tolerance * np.linalg.norm(vector) + 1e-12
        )
