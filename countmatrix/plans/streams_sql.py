"""Independent SQL of the per-release cell log-sums kept by the triplet stream.

Valid rows as for the current counts, de-duplicated per (experiment,
release, cell, gene); every release is kept.
"""

CELL_LOG_SUMS_BY_RELEASE_SQL = """
WITH valid AS (
  SELECT u.* FROM umi_counts u
  WHERE u.umi IS NOT NULL AND NOT isnan(u.umi) AND NOT isinf(u.umi) AND u.umi >= 0
    AND u.gene_id IN (SELECT gene_id FROM genes)
    AND EXISTS (SELECT 1 FROM cells c WHERE c.cell_id = u.cell_id AND c.experiment_id = u.experiment_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id, release_no, cell_id, gene_id
                               ORDER BY loaded_at DESC, umi DESC) AS rn FROM valid
),
k AS (SELECT * FROM ranked WHERE rn = 1),
s AS (
  SELECT experiment_id, release_no, cell_id, sum(ln(1 + umi)) AS log_sum,
         sum(CASE WHEN umi > 0 THEN 1 ELSE 0 END)::BIGINT AS n_entries
  FROM k GROUP BY ALL
)
SELECT experiment_id, release_no, cell_id, log_sum, n_entries,
       CASE WHEN log_sum <> 0 THEN (SELECT count(*) FROM genes)::DOUBLE / log_sum END AS alpha
FROM s
"""
