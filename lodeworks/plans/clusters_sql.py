"""DuckDB reference SQL for the individual k-means steps."""

from lodeworks.plans.inputs_sql import POINTS_CTE

_ASSIGNMENTS_CTE = f"""{POINTS_CTE},
centroids AS (SELECT * FROM start_centroids WHERE start_set = 'main'),
distances AS (
    SELECT p.*, cluster_no,
        (p.f0 - c.f0) ** 2 + (p.f1 - c.f1) ** 2 + (p.f2 - c.f2) ** 2 + (p.f3 - c.f3) ** 2 AS sq_dist
    FROM points p, centroids c
),
assigned AS (
    SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq_dist, cluster_no) = 1
)"""

CENTROID_DISTANCES = (
    f"WITH {_ASSIGNMENTS_CTE} SELECT point_id, cluster_no, sq_dist FROM distances"
)

NEAREST_CENTROIDS = (
    f"WITH {_ASSIGNMENTS_CTE} SELECT point_id, cluster_no, sq_dist FROM assigned"
)

UPDATED_CENTROIDS = f"""WITH {_ASSIGNMENTS_CTE},
moved AS (
    SELECT cluster_no, count(point_id) AS points,
        avg(coalesce(a.f0, c.f0)) AS f0, avg(coalesce(a.f1, c.f1)) AS f1,
        avg(coalesce(a.f2, c.f2)) AS f2, avg(coalesce(a.f3, c.f3)) AS f3
    FROM centroids c LEFT JOIN assigned a USING (cluster_no) GROUP BY cluster_no
)
SELECT m.*, list_distance([m.f0, m.f1, m.f2, m.f3], [c.f0, c.f1, c.f2, c.f3]) AS shift
FROM moved m JOIN centroids c USING (cluster_no)"""
