"""NumPy reference implementations used to validate the distributed numeric operators."""

import math

import numpy as np
import pandas as pd

FEATURES = ["f0", "f1", "f2", "f3"]


def load_points(data_dir, table="measurements"):
    """Return rows with finite features, deduplicated and sorted by ID, along with their feature matrix."""
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    pdf = pdf[np.isfinite(pdf[FEATURES]).all(axis=1)]
    pdf = pdf.drop_duplicates("point_id").sort_values("point_id")
    return pdf, pdf[FEATURES].to_numpy()


def load_initial_centroids(data_dir):
    """Load the initial centroids, keyed by ``start_set``."""
    pdf = pd.read_parquet(f"{data_dir}/start_centroids.parquet").sort_values(
        "cluster_no"
    )
    return {
        name: group[FEATURES].to_numpy() for name, group in pdf.groupby("start_set")
    }


def load_embeddings(data_dir):
    """Load the finite, 64-dimensional embeddings, sorted by ID."""
    pdf = (
        pd.read_parquet(f"{data_dir}/embeddings.parquet")
        .dropna(subset="embedding")
        .sort_values("vec_id")
    )
    valid_vectors = [
        vector
        for vector in pdf.embedding
        if len(vector) == 64 and np.isfinite(vector).all()
    ]
    return np.stack(valid_vectors).astype(float)


def squared_distances(points, centroids):
    """Return squared Euclidean distances with shape ``(n_points, n_centroids)``."""
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def cluster_means(points, labels, fallback):
    """Return the mean of each cluster, using the fallback centroid for empty clusters."""
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else centroid
            for i, centroid in enumerate(fallback)
        ]
    )


def lloyd(points, centroids, max_iterations=500):
    """Run Lloyd's algorithm and return the final centroids and per-iteration ``(cost, n_reassigned)``."""
    labels, history = np.full(len(points), -1), []
    while len(history) < max_iterations and not (history and history[-1][1] == 0):
        distances = squared_distances(points, centroids)
        history.append(
            (
                float(distances.min(axis=1).sum()),
                int((distances.argmin(axis=1) != labels).sum()),
            )
        )
        labels = distances.argmin(axis=1)
        centroids = cluster_means(points, labels, centroids)
    return centroids, history


def misassigned_fraction(points, labels, distances, tolerance):
    """Return the fraction of points closer to another cluster's mean by more than ``tolerance``.

    If ``distances`` is given, also assert that it matches each point's squared distance to its cluster mean.
    """
    cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
    all_distances = squared_distances(
        points, [points[labels == label].mean(axis=0) for label in cluster_ids]
    )
    assigned_distances = all_distances[np.arange(len(points)), cluster_indices]
    if distances is not None:
        np.testing.assert_allclose(distances, assigned_distances, atol=1e-9)
    return np.mean(assigned_distances - all_distances.min(axis=1) > tolerance)


def silhouette_scores(points, labels):
    """Return ``(cluster, size, mean silhouette)`` per cluster, using pairwise squared distances."""
    scores = np.zeros(len(points))
    masks = {label: labels == label for label in set(labels)}
    for i, cluster in enumerate(labels):
        distances = np.square(points - points[i]).sum(axis=1)
        if masks[cluster].sum() > 1:
            intra_dist = distances[masks[cluster]].sum() / (masks[cluster].sum() - 1)
            inter_dist = min(
                distances[masks[other]].mean() for other in masks.keys() - {cluster}
            )
            scores[i] = (inter_dist - intra_dist) / max(intra_dist, inter_dist)
    return [(label, mask.sum(), scores[mask].mean()) for label, mask in masks.items()]


def principal_components(points):
    """Compute the top three components by SVD, signed so that the largest-magnitude loading is positive."""
    components = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[2][:3]
    return np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components
        ]
    )


def project(points, training_points):
    """Project ``points`` onto the principal components of ``training_points``."""
    return (points - training_points.mean(axis=0)) @ principal_components(
        training_points
    ).T


def fit_daily_centroids(daily_batches, centroids):
    """Return ``(date, cluster, weight, *position)`` rows after each ``(date, points)`` batch.

    Points from earlier batches keep their original cluster assignments.
    """
    seen, labels, history = (
        np.empty((0, centroids.shape[1])),
        np.empty(0, dtype=int),
        [],
    )
    for date, points in daily_batches:
        labels = np.concatenate(
            [labels, squared_distances(points, centroids).argmin(axis=1)]
        )
        seen = np.concatenate([seen, points])
        centroids = cluster_means(seen, labels, centroids)
        history += [
            (date, i, int((labels == i).sum()), *mean.tolist())
            for i, mean in enumerate(centroids)
        ]
    return history


def normalize_rows(entries):
    """Return the non-empty rows of a sparse matrix as a dense, L2-normalized array in row order."""
    rows, columns, values = map(np.array, zip(*entries))
    dense = np.zeros((len(set(rows)), columns.max() + 1))
    dense[np.unique(rows, return_inverse=True)[1], columns] = values
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


def pairwise_cosines(entries):
    """Return ``{(i, j): cosine similarity}`` for all row pairs whose exact dot product is nonzero."""
    rows = {}
    for i, j, value in entries:
        rows.setdefault(i, {})[j] = value
    norms = {
        i: math.sqrt(sum(value * value for value in row.values()))
        for i, row in rows.items()
    }
    dot_products = {
        (a, b): sum(value * rows[b].get(j, 0) for j, value in rows[a].items())
        for a in rows
        for b in rows
    }
    return {
        (a, b): dot / (norms[a] * norms[b])
        for (a, b), dot in dot_products.items()
        if dot
    }


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups
