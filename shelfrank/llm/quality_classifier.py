"""Document quality classification using k-nearest neighbours and latent semantic analysis (LSA).

Each text is a bag of hashed terms. Every word produces two terms: the word itself and its shape, which encodes case,
trailing punctuation and whether it ends a repeated trigram. Terms are weighted by inverse document frequency (IDF)
and projected onto the leading singular vectors of the whole corpus (Deerwester et al., 1990). The term matrix is
sparse, and its singular vectors are computed by randomized subspace iteration (Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.documents import (
    bounded_sample,
    select_keyed_texts,
    map_batches,
    aggregate_quality_labels,
    sum_batches,
)
from shelfrank.llm.words import Words, string_bytes
from shelfrank.operators.batches import from_matrix, to_matrix
from shelfrank.operators.ranking import first_per_key

_WORD_SHAPE_TERMS = 251

# Randomized SVD settings: passes over the corpus, and extra dimensions that are computed and then discarded.
_POWER_ITERATIONS = 3
_OVERSAMPLING_DIMENSIONS = 10

# Maximum number of cosine similarities a task holds in memory, and the tolerance for treating two as tied.
_BLOCK_COSINES = 1_000_000
_TIE_TOLERANCE = 1e-9

# The projection is float32, so cosine similarities and relative singular values below this are rounding error.
_NOISE_THRESHOLD = 1e-6


@dataclass(frozen=True)
class KnnModel:
    """Fitted model with the LSA ``projection`` and the unit ``vectors`` and ``labels`` of the training examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class _TermMatrix:
    """Sparse document-term matrix in row-major order, where ``sizes`` is the number of nonzero entries per row."""

    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def project(self, basis: np.ndarray) -> np.ndarray:
        """Return the dot product of each basis vector with each document."""
        is_nonempty = self.sizes > 0
        products = np.zeros((len(basis), len(self.sizes)))
        row_offsets = (np.cumsum(self.sizes) - self.sizes)[is_nonempty]
        for product, vector in zip(products, basis):
            product[is_nonempty] = np.add.reduceat(
                vector.take(self.terms) * self.values, row_offsets
            )
        return products


def train(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 48,
    max_examples: int = 10_000,
    n_word_features: int = 2**17,
) -> KnnModel:
    """Fit the latent space on all documents and embed up to ``max_examples`` labelled examples.

    ``labels`` has ``doc_id`` and ``quality`` columns. Labels other than 0 or 1 and labels with no matching document
    are ignored, and multiple labels for a document are averaged. Examples are sampled by hash to limit broadcast size.

    Words are hashed into ``n_word_features`` buckets, so words that collide are indistinguishable. Each task holds
    a few arrays of about ``8 * dimensions * n_word_features`` bytes.
    """
    texts = select_keyed_texts(docs)
    projection = _fit_latent_space(
        texts.select("text"), dimensions, n_word_features + _WORD_SHAPE_TERMS
    )
    labelled = aggregate_quality_labels(labels).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = texts.join(
        F.broadcast(bounded_sample(labelled, max_examples, "doc_id")), "doc_id"
    )
    sampled = first_per_key(sampled, ["doc_id"], ["text_hash"])
    examples = map_batches(
        sampled,
        _embed_examples,
        "doc_id long, label double, vector array<double>",
        projection,
    )
    examples = examples.toArrow().sort_by("doc_id")
    vectors = (
        to_matrix(examples["vector"])
        if len(examples)
        else np.empty((0, len(projection)))
    )
    return KnnModel(projection, vectors, examples["label"].to_numpy())


def classify(docs: DataFrame, model: KnnModel, k: int = 15) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``: the cosine-weighted mean label of its k nearest examples.

    Uses brute-force search in blocks, without a shuffle. All examples tied with the k-th neighbour are included.
    Texts with no similar example, such as null or empty texts, get the mean label, or 0.5 if the model has no
    examples. Scores depend only on the full, untruncated text, so duplicate rows get identical scores and other
    columns are ignored. Empty input returns no rows.
    """
    return map_batches(
        select_keyed_texts(docs).drop("text_hash"),
        _predict_batch,
        "doc_id long, score double",
        model,
        k,
    )


def _fit_latent_space(texts: DataFrame, dimensions: int, n_features: int) -> np.ndarray:
    """Fit the projection matrix, with one row of term weights per latent dimension."""
    basis = np.random.default_rng(0).standard_normal(
        (min(dimensions + _OVERSAMPLING_DIMENSIONS, n_features), n_features), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        _refine_basis(basis, texts)
    return basis[:dimensions]


def _refine_basis(basis: np.ndarray, texts: DataFrame) -> None:
    """Run one subspace iteration over the corpus, updating ``basis`` in place. The basis includes the IDF weights."""
    sums = sum_batches(texts, _term_products, (len(basis) + 2, basis.shape[1]), basis)
    products, doc_frequencies, n_docs = sums[:-2], sums[-2], sums[-1]
    idf = 1 + np.log((1 + n_docs) / (1 + doc_frequencies))
    products *= idf
    r_factors = [
        np.linalg.qr(block, mode="r") for block in np.array_split(products.T, 32)
    ]
    _, singular_values, vt = np.linalg.svd(np.vstack(r_factors), full_matrices=False)
    np.matmul(
        vt
        / np.where(
            singular_values > _NOISE_THRESHOLD * singular_values[0],
            singular_values,
            np.inf,
        )[:, None],
        products,
        out=basis,
    )
    basis *= idf


def _term_products(batch: pa.RecordBatch, basis: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the rows of ``basis @ X.T @ X`` for term matrix X, then document frequencies, then the document count."""
    n_features = basis.shape[1]
    matrix = _build_term_matrix(batch["text"], n_features)
    for products in matrix.project(basis):
        yield np.bincount(
            matrix.terms, np.repeat(products, matrix.sizes) * matrix.values, n_features
        )
    yield np.bincount(matrix.terms, minlength=n_features)
    yield np.full(n_features, len(batch))


def _build_term_matrix(texts: pa.Array, n_features: int) -> _TermMatrix:
    """Build a document-term matrix of the square roots of relative term frequencies."""
    words = Words.split(texts)
    n_word_features = n_features - _WORD_SHAPE_TERMS
    terms = (words.distinct_hashes % n_word_features)[
        words.codes
    ], n_word_features + _word_shapes(words) % _WORD_SHAPE_TERMS
    flat_indices, counts = np.unique(
        np.concatenate([words.rows * n_features + term for term in terms]),
        return_counts=True,
    )
    rows, terms = np.divmod(flat_indices, n_features)
    return _TermMatrix(
        np.bincount(rows, minlength=len(texts)),
        terms,
        np.sqrt(counts / (2 * words.counts[rows])),
    )


def _word_shapes(words: Words) -> np.ndarray:
    data, offsets = string_bytes(words.distinct)
    punctuation = np.array(
        [0 if byte > 127 or chr(byte).isalnum() else byte for byte in range(256)]
    )
    shapes = punctuation[data[offsets[1:] - 1]]
    for predicate in pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_alpha:
        shapes = 2 * shapes + np.asarray(predicate(words.distinct))

    trigram_starts = words.windows(3)
    is_repeat = np.zeros(len(words.codes), bool)
    is_repeat[trigram_starts + 2] = pd.Index(
        words.run_hashes(trigram_starts, 3) ^ words.rows[trigram_starts]
    ).duplicated()
    return 2 * shapes[words.codes] + is_repeat


def _embed(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    vectors = _build_term_matrix(texts, projection.shape[1]).project(projection).T
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _TIE_TOLERANCE
    )


def _embed_examples(batch: pa.RecordBatch, projection: np.ndarray) -> dict:
    vectors = from_matrix(_embed(batch["text"], projection))
    return {"doc_id": batch["doc_id"], "label": batch["label"], "vector": vectors}


def _predict_batch(batch: pa.RecordBatch, model: KnnModel, k: int) -> dict:
    n_examples = len(model.labels)
    if not n_examples:
        return {"doc_id": batch["doc_id"], "score": np.full(len(batch), 0.5)}
    vectors = _embed(batch["text"], model.projection)
    scores = np.full(len(batch), model.labels.mean())
    block_size = max(1, _BLOCK_COSINES // n_examples)
    kth = max(0, n_examples - k)
    for start, end in pairwise([*range(0, len(batch), block_size), len(batch)]):
        similarities = vectors[start:end] @ model.vectors.T
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _NOISE_THRESHOLD,
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(similarities >= cutoffs), n_examples
        )
        weights = similarities[rows, neighbours]
        total_weight, weighted_sum = (
            np.bincount(rows, votes, end - start)
            for votes in (weights, weights * model.labels[neighbours])
        )
        np.divide(
            weighted_sum, total_weight, out=scores[start:end], where=total_weight > 0
        )
    return {"doc_id": batch["doc_id"], "score": scores.round(6)}
