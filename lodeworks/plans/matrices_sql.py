"""Expected results of the matrix queries, expressed in DuckDB SQL."""

from lodeworks.plans.inputs_sql import MATRIX_CTE, matrix_cells_cte


def matrix_product_sql(left: str, right: str) -> str:
    """Build the SQL to multiply two sparse matrices, given as tables or subqueries of ``(i, j, v)`` cells."""
    return f"""
SELECT a.i, b.j, sum(a.v * b.v)::BIGINT AS v FROM {left} a JOIN {right} b ON a.j = b.i
GROUP BY a.i, b.j HAVING sum(a.v * b.v) <> 0"""


NORMS_CTE = """
row_norms AS (SELECT i AS idx, count(*) AS cells, sqrt(sum(v::DOUBLE * v)) AS norm
    FROM cells GROUP BY i),
column_norms AS (SELECT j AS idx, count(*) AS cells, sqrt(sum(v::DOUBLE * v)) AS norm
    FROM cells GROUP BY j)"""

COSINES_CTE = f"""{MATRIX_CTE}, {NORMS_CTE},
cosines AS (
    SELECT i, j, dot / (a.norm * b.norm) AS cosine
    FROM (SELECT a.i, b.i AS j, sum(a.v::HUGEINT * b.v) AS dot
        FROM cells a JOIN cells b USING (j) GROUP BY 1, 2)
    JOIN row_norms a ON a.idx = i JOIN row_norms b ON b.idx = j
    WHERE dot <> 0
)"""

MATRIX_CELLS = f"WITH {MATRIX_CTE} SELECT i, j, v FROM cells"

VALIDATION_REPORT = f"""WITH {MATRIX_CTE},
positions AS (SELECT count(*) AS n, count(DISTINCT v) AS variants, max(v) AS v
    FROM cells_triples GROUP BY i, j)
SELECT (SELECT count(*) FROM matrix_lines) AS n_lines,
    (SELECT count(*) FROM matrix_lines WHERE coalesce(line, '') = '') AS empty_lines,
    (SELECT count(*) FROM cells_triples) AS good_lines,
    (SELECT count(*) FROM matrix_lines WHERE line <> '') - (SELECT count(*) FROM cells_triples) AS bad_lines,
    (SELECT count(*) FROM positions WHERE n > 1) AS repeated_positions,
    (SELECT count(*) FROM positions WHERE variants > 1) AS conflicting_positions,
    (SELECT count(*) FROM positions WHERE v = 0) AS zero_positions,
    (SELECT count(*) FROM cells) AS cells,
    (SELECT count(*) FROM cells WHERE i >= 68746 OR j >= 68746) AS outside_cells,
    (SELECT greatest(max(i), max(j)) FROM cells) AS max_index"""

MATRIX_NORMS = f"""WITH {MATRIX_CTE}, {NORMS_CTE}
SELECT 'row' AS axis, * FROM row_norms UNION ALL SELECT 'column', * FROM column_norms"""

MATRIX_PRODUCT = f"WITH {MATRIX_CTE}, {matrix_cells_cte('matrix_b_lines', 'b_cells')} {matrix_product_sql('cells', 'b_cells')}"

MATRIX_CUBE = f"WITH {MATRIX_CTE}, squared AS ({matrix_product_sql('cells', 'cells')}) {matrix_product_sql('cells', 'squared')}"

ROW_COLUMN_COSINE = f"""WITH {MATRIX_CTE}, {NORMS_CTE}
SELECT i, j, v / (a.norm * b.norm) AS cosine
FROM ({matrix_product_sql("cells", "cells")}) JOIN row_norms a ON a.idx = i JOIN column_norms b ON b.idx = j"""

TOP_NEIGHBOURS = f"""WITH {COSINES_CTE}
SELECT i, (row_number() OVER (PARTITION BY i ORDER BY round(cosine, 9) DESC, j))::INT AS place, j, cosine
FROM cosines WHERE i <> j AND cosine > 0 QUALIFY place <= 10"""

SIMILAR_PAIRS = f"WITH {COSINES_CTE} SELECT i, j, cosine FROM cosines WHERE i < j AND round(cosine, 9) >= 0.8"

SIMILARITY_GROUPS = f"""WITH RECURSIVE {COSINES_CTE},
links AS (SELECT i, j FROM cosines WHERE round(cosine, 9) >= 0.8),
connected AS (SELECT i, j FROM links
    UNION SELECT connected.i, links.j FROM connected JOIN links ON links.i = connected.j)
SELECT i, min(j) AS group_id, count(*) AS group_size FROM connected GROUP BY i"""

RANDOM_WALK_RANK = f"""WITH RECURSIVE {MATRIX_CTE},
shares AS (SELECT i, j, abs(v) / sum(abs(v)) OVER (PARTITION BY i) AS share FROM cells),
nodes AS (SELECT idx, count(*) OVER () AS n FROM (SELECT i AS idx FROM cells UNION SELECT j FROM cells)),
moves AS (
    SELECT i, j, share, false AS stranded FROM shares
    UNION ALL SELECT idx, idx, 0, idx NOT IN (SELECT i FROM cells) FROM nodes
),
walk AS (
    SELECT 0 AS step, idx, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, j, n,
        0.15 / n + 0.85 * (sum(score * share) + sum(sum(if(stranded, score, 0))) OVER () / n)
    FROM walk JOIN moves ON moves.i = walk.idx WHERE step < 20 GROUP BY step, j, n
)
SELECT idx, score FROM walk WHERE step = 20"""
