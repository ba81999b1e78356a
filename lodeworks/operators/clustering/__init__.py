"""k-means clustering and PCA on points: rows with an id and an ``array<double>`` column named ``features``.

The points stay distributed. Each pass returns a small aggregate per task, and only models are held on
the driver.
"""
