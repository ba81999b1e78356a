"""PCA for dense vectors. Fitting takes one pass, and projection adds no pass beyond the scan."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.functions import kernels
from lodeworks.functions.vectors import centred_dot_products, squared_distances
from lodeworks.operators.clustering.blocks import VectorBlocks
from lodeworks.operators.clustering.centroids import Centroids

DEFAULT_COMPONENTS = 3

_WEIGHT_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class PcaModel:
    """The feature ``mean``, the principal ``components`` (one per row) and their explained ``variances``."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, width: int, num_components: int
    ) -> "PcaModel | None":
        """Build a model from packed moments. Return None if there are fewer than two points.

        Each component's sign is chosen so that its largest-magnitude weight (the first on ties) is positive.
        Components beyond the number of features are zero.
        """
        num_points, mean, scatter = kernels.unpack_moments(width, moments)
        if num_points < 2:
            return None
        covariance = scatter / (num_points - 1)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        components = np.zeros((num_components, width))
        variances = np.zeros(num_components)
        for i, (value, vector) in enumerate(
            zip(eigenvalues[::-1][:num_components], eigenvectors.T[::-1])
        ):
            max_index = np.argmax(
                np.abs(vector) >= np.abs(vector).max() - _WEIGHT_TIE_TOLERANCE
            )
            components[i], variances[i] = vector * np.sign(vector[max_index]), max(
                value, 0.0
            )
        return cls(mean, components, variances, float(np.trace(covariance)))

    @classmethod
    def from_document(cls, document: dict) -> "PcaModel":
        """Deserialize a model from the output of :meth:`to_document`."""
        arrays = (
            np.array(document[name]) for name in ("mean", "components", "variances")
        )
        return cls(*arrays, document["total_variance"])

    def to_document(self) -> dict:
        """Serialize to a dict that round-trips losslessly through JSON."""
        return {
            "mean": self.mean.tolist(),
            "components": self.components.tolist(),
            "variances": self.variances.tolist(),
            "total_variance": self.total_variance,
        }


def get_component_names(num_components: int = DEFAULT_COMPONENTS) -> list[str]:
    """Return the component column names: ``pc1``, ``pc2`` and so on."""
    return [f"pc{i + 1}" for i in range(num_components)]


def fit_pca(
    points: DataFrame, width: int, num_components: int = DEFAULT_COMPONENTS
) -> PcaModel | None:
    """Fit PCA on centred, unscaled ``features``. Return None if there are fewer than two points.

    Only the covariance matrix is collected to the driver, so this scales to a few thousand features.
    """
    blocks = VectorBlocks(points.select("features"), width)
    moments = blocks.summarise(kernels.moments, partial(kernels.merge_moments, width))
    return (
        None
        if moments is None
        else PcaModel.from_moments(moments, width, num_components)
    )


def fit_centroid_pca(
    centroids: Centroids, num_components: int = DEFAULT_COMPONENTS
) -> PcaModel | None:
    """Fit PCA on the centroids only, weighting each equally."""
    return PcaModel.from_moments(
        kernels.moments(centroids.positions.T), centroids.width, num_components
    )


def pca_project(points: DataFrame, model: PcaModel | None) -> DataFrame:
    """Add each point's PCA coordinates and its squared reconstruction error, ``residual``.

    Return an empty DataFrame if ``model`` is None, as it is after fitting fewer than two points.
    """
    if model is None:
        null_double = F.lit(None).cast("double")
        return points.withColumns(
            {name: null_double for name in (*get_component_names(), "residual")}
        ).limit(0)
    component_names = get_component_names(len(model.components))
    sq_dist_to_mean = squared_distances("features", np.array([model.mean]))[0]
    residual = sq_dist_to_mean - sum(
        F.col(name) * F.col(name) for name in component_names
    )
    return (
        points.withColumn(
            "coordinates",
            centred_dot_products("features", model.mean, model.components),
        )
        .withColumns(
            {name: F.col("coordinates")[i] for i, name in enumerate(component_names)}
        )
        .withColumn("residual", F.greatest(residual, F.lit(0.0)))
        .drop("coordinates")
    )
