"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element draws an exponentially distributed value per register. A register stores the minimum, quantized on
a logarithmic scale and negated. Sketches merge by element-wise maximum, and two sets have the same value in a
register with probability at least their Jaccard similarity.
"""

import math

import numpy as np

from lodeworks.llm.buffers import mix64

REGISTER_DTYPE = np.dtype("<u2")

# Logarithm base and exponential rate, chosen so that 16-bit registers support 10^18 elements.
_BASE = 1.001
_RATE = 20.0

_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MAX_POINTS_PER_BATCH = 256
_LIKELIHOOD_GRID = 32


def sketch(
    hashes: np.ndarray, set_ids: np.ndarray, n_sets: int, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set from 64-bit element hashes and each element's set index.

    Each element generates ascending points with exponential spacings, each assigned to a random register. It stops
    at the first point that cannot lower any register of its set, so a large set costs about one point per element.
    """
    minima = np.full((n_sets, n_registers), np.inf)
    last_points, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        count = min(max(n_drawn // 2, 1), _MAX_POINTS_PER_BATCH)
        bits = mix64(
            hashes
            + np.arange(n_drawn + 1, n_drawn + count + 1, dtype=np.uint64)[:, None]
            * _STRIDE
        )
        spacings = np.log(((bits >> 24).view(np.int64) + 0.5) / (1 << 40)) / (
            -_RATE * n_registers
        )
        points = last_points + np.cumsum(spacings, axis=0)
        flat_idx = set_ids * n_registers + (
            (bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        )
        np.minimum.at(minima.ravel(), flat_idx.ravel(), points.ravel())
        active = points[-1] < minima.max(axis=1)[set_ids]
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_drawn = n_drawn + count
    levels = np.floor(1 - np.log(minima) / math.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


def estimate_jaccard(
    query: np.ndarray, query_size: int, candidates: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity between the query and each candidate, to within 1/32."""
    similarities = _similarity_grid(query_size, sizes)
    best_idx = _log_likelihood(
        query, query_size, candidates, sizes, similarities
    ).argmax(axis=0)
    return similarities[best_idx, np.arange(len(sizes))]


def may_reach_threshold(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    sizes: np.ndarray,
    threshold: float,
    miss_rate: float,
) -> np.ndarray:
    """Return a mask of candidates that may meet the similarity threshold, with false negative rate ``miss_rate``.

    A pair is rejected if its joint estimate is below the threshold and more than ``1 / miss_rate`` times as likely.
    """
    estimates = estimate_jaccard(query, query_size, candidates, sizes)
    cutoffs = np.minimum(threshold, _similarity_grid(query_size, sizes)[-1])
    best_loglik, cutoff_loglik = _log_likelihood(
        query, query_size, candidates, sizes, np.stack([estimates, cutoffs])
    )
    return (estimates >= cutoffs) | (cutoff_loglik - best_loglik >= math.log(miss_rate))


def binomial_lower_bound(trials: int, p: float, miss_rate: float) -> int:
    """Return the largest success count ``k`` with ``P(X < k) <= miss_rate``, where ``X ~ Binomial(trials, p)``."""
    cdf = 0.0
    for successes in range(trials):
        cdf += (
            math.comb(trials, successes)
            * p**successes
            * (1 - p) ** (trials - successes)
        )
        if cdf > miss_rate:
            return successes
    return trials


def _similarity_grid(query_size: int, sizes: np.ndarray) -> np.ndarray:
    """Return a similarity grid per pair, up to the value at which the smaller set is a subset of the larger."""
    steps = np.linspace(1e-6, 1 - 1e-6, _LIKELIHOOD_GRID + 1)
    return steps[:, None] * (
        np.minimum(query_size, sizes) / np.maximum(query_size, sizes)
    )


def _log_likelihood(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    sizes: np.ndarray,
    similarity: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood of the query's counts of higher, lower and equal registers, given both set sizes."""
    n_higher = (query > candidates).sum(axis=1)
    n_lower = (query < candidates).sum(axis=1)
    query_share = query_size / (query_size + sizes)
    p_higher = _higher_register_probability(
        query_share - (1 - query_share) * similarity
    )
    p_lower = _higher_register_probability(1 - query_share - query_share * similarity)
    n_equal = len(query) - n_higher - n_lower
    return (
        n_higher * np.log(p_higher)
        + n_lower * np.log(p_lower)
        + n_equal * np.log1p(-p_higher - p_lower)
    )


def _higher_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is higher, given the fraction of the union unique to that set."""
    return -np.log1p(-exclusive_share * (_BASE - 1) / _BASE) / math.log(_BASE)
