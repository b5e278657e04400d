"""Independent SQL statements of what the triplet jobs return.

They are written for an engine that sees the delivered tables as views under
their own names (genes, experiments, cells, umi_counts), and serve as test
oracles: each states the result directly from the raw tables, without the
Spark plans' shortcuts (sparse sums, windows, semi joins).
"""

# Current counts: valid rows of each experiment's latest release, latest
# loaded row per (experiment, cell, gene), larger umi on a tie, zeros absent.
CURRENT_COUNTS_CTE = """
rel AS (SELECT experiment_id, max(release_no) AS cur FROM umi_counts GROUP BY experiment_id),
valid AS (
  SELECT u.* FROM umi_counts u
  JOIN rel ON u.experiment_id = rel.experiment_id AND u.release_no = rel.cur
  WHERE u.umi IS NOT NULL AND NOT isnan(u.umi) AND NOT isinf(u.umi) AND u.umi >= 0
    AND u.gene_id IN (SELECT gene_id FROM genes)
    AND EXISTS (SELECT 1 FROM cells c WHERE c.cell_id = u.cell_id AND c.experiment_id = u.experiment_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id, cell_id, gene_id
                               ORDER BY loaded_at DESC, umi DESC) AS rn
  FROM valid
),
cur AS (
  SELECT experiment_id, gene_id, cell_id, release_no, umi, loaded_at FROM ranked WHERE rn = 1 AND umi > 0
),
tc AS (
  SELECT c.* FROM cells c JOIN experiments e USING (experiment_id) WHERE e.delivery = 'triplets'
),
m AS (SELECT cur.* FROM cur JOIN tc USING (experiment_id, cell_id)),
n AS (SELECT count(*)::DOUBLE AS n FROM genes),
cs AS (
  SELECT tc.experiment_id, tc.cell_id,
         coalesce(sum(m.umi), 0)::DOUBLE AS library_size,
         count(m.umi)::BIGINT AS n_detected,
         coalesce(sum(ln(1 + m.umi)), 0)::DOUBLE AS log_sum,
         min(m.umi) AS min_umi, max(m.umi) AS max_umi
  FROM tc LEFT JOIN m USING (experiment_id, cell_id)
  GROUP BY tc.experiment_id, tc.cell_id
),
sf AS (
  SELECT cs.*, CASE WHEN log_sum <> 0 THEN log_sum / n END AS size_factor FROM cs, n
),
sfs AS (
  SELECT sf.*, size_factor / avg(size_factor) OVER (PARTITION BY experiment_id) AS size_factor_scaled FROM sf
)
"""


def _with(select: str) -> str:
    return "WITH " + CURRENT_COUNTS_CTE.strip() + "\n" + select


CURRENT_COUNTS_SQL = _with("SELECT * FROM cur")

UMI_COUNT_REJECTS_SQL = """
SELECT experiment_id, release_no, cell_id, gene_id, umi, loaded_at,
  CASE WHEN umi IS NULL THEN 'null_umi'
       WHEN isnan(umi) OR isinf(umi) THEN 'not_finite'
       WHEN umi < 0 THEN 'negative_umi'
       WHEN gene_id NOT IN (SELECT gene_id FROM genes) THEN 'unknown_gene'
       WHEN NOT EXISTS (SELECT 1 FROM cells c WHERE c.cell_id = u.cell_id AND c.experiment_id = u.experiment_id)
         THEN 'unknown_cell' END AS reason
FROM umi_counts u
WHERE umi IS NULL OR isnan(umi) OR isinf(umi) OR umi < 0
   OR gene_id NOT IN (SELECT gene_id FROM genes)
   OR NOT EXISTS (SELECT 1 FROM cells c WHERE c.cell_id = u.cell_id AND c.experiment_id = u.experiment_id)
"""

EXPERIMENT_SUMMARY_SQL = _with("""
, anyvalid AS (
  SELECT DISTINCT u.experiment_id FROM umi_counts u
  WHERE u.umi IS NOT NULL AND NOT isnan(u.umi) AND NOT isinf(u.umi) AND u.umi >= 0
    AND u.gene_id IN (SELECT gene_id FROM genes)
    AND EXISTS (SELECT 1 FROM cells c WHERE c.cell_id = u.cell_id AND c.experiment_id = u.experiment_id)
)
SELECT cs.experiment_id,
       CASE WHEN cs.experiment_id IN (SELECT experiment_id FROM anyvalid)
            THEN (SELECT cur FROM rel WHERE rel.experiment_id = cs.experiment_id) END::INTEGER AS release_no,
       (SELECT count(*) FROM genes)::BIGINT AS n_genes,
       count(*)::BIGINT AS n_cells,
       sum(n_detected)::BIGINT AS n_entries,
       sum(n_detected)::DOUBLE / ((SELECT count(*) FROM genes) * count(*)) AS density,
       sum(library_size)::DOUBLE AS total_umi,
       sum(CASE WHEN n_detected = 0 THEN 1 ELSE 0 END)::BIGINT AS n_empty_cells
FROM cs GROUP BY cs.experiment_id
""".replace("\n, anyvalid", ", anyvalid", 1))

CELL_QC_SUMMARY_SQL = _with("""
SELECT experiment_id, cell_id, library_size, n_detected, log_sum,
       CASE WHEN log_sum <> 0 THEN n / log_sum END AS alpha, size_factor, size_factor_scaled
FROM sfs, n
""")

CELL_LIBRARY_SIZES_SQL = _with("SELECT experiment_id, cell_id, library_size AS total FROM cs")

COLUMN_LOG_SUMS_SQL = _with("SELECT experiment_id, cell_id, log_sum FROM cs")

COLUMN_MINS_SQL = _with("""
SELECT experiment_id, cell_id, n_detected AS n_entries,
       CASE WHEN n_detected < n THEN 0.0 ELSE min_umi END AS min_count,
       coalesce(max_umi, 0.0) AS max_count
FROM cs, n
""")

PARETO_ALPHA_SQL = _with("SELECT experiment_id, cell_id, CASE WHEN log_sum <> 0 THEN n / log_sum END AS alpha FROM cs, n")

PARETO_ALPHA_WITH_MIN_SQL = _with("""
, mm AS (
  SELECT cs.*, CASE WHEN n_detected < n THEN 0.0 ELSE min_umi END AS mn,
         coalesce(max_umi, 0.0) AS mx FROM cs, n
)
SELECT experiment_id, cell_id,
       CASE WHEN mn = mx THEN NULL ELSE n / (log_sum - n * ln(1 + mn)) END AS alpha
FROM mm, n
""".replace("\n, mm", ", mm", 1))

SIZE_FACTORS_SQL = _with("SELECT experiment_id, cell_id, size_factor, size_factor_scaled FROM sfs")

PARETO_NORMALIZE_SQL = _with("""
SELECT m.experiment_id, m.gene_id, m.cell_id, m.umi * n / cs.log_sum AS normalized
FROM m JOIN cs USING (experiment_id, cell_id), n
""")

PARETO_NORMALIZE_UNGUARDED_SQL = _with("""
SELECT m.experiment_id, m.gene_id, m.cell_id, m.umi * n / cs.log_sum AS normalized
FROM m JOIN cs USING (experiment_id, cell_id), n
UNION ALL
SELECT cs.experiment_id, g.gene_id, cs.cell_id, 'NaN'::DOUBLE AS normalized
FROM cs, genes g WHERE cs.n_detected = 0
""")

LOG_NORMALIZE_SQL = _with("""
SELECT m.experiment_id, m.gene_id, m.cell_id, log2(1 + m.umi / sfs.size_factor_scaled) AS value
FROM m JOIN sfs USING (experiment_id, cell_id)
""")

LOG1P_COUNTS_SQL = _with("SELECT experiment_id, gene_id, cell_id, ln(1 + umi) AS value FROM m")

SUBTRACT_LOG_MIN_SQL = _with("""
, mins AS (
  SELECT cs.experiment_id, cs.cell_id, CASE WHEN n_detected < n THEN 1.0 ELSE 1 + min_umi END AS m1 FROM cs, n
)
SELECT * FROM (
  SELECT m.experiment_id, m.gene_id, m.cell_id, ln(1 + m.umi) - ln(mins.m1) AS value
  FROM m JOIN mins USING (experiment_id, cell_id)
) WHERE value <> 0
""".replace("\n, mins", ", mins", 1))

ADD_SCALAR_SQL = _with("""
SELECT tc.experiment_id, g.gene_id, tc.cell_id, coalesce(m.umi, 0) + 1.0 AS value
FROM tc CROSS JOIN genes g
LEFT JOIN m ON m.experiment_id = tc.experiment_id AND m.cell_id = tc.cell_id AND m.gene_id = g.gene_id
""")

TRANSPOSE_COUNTS_SQL = _with(
    "SELECT experiment_id, cell_id AS row_id, gene_id AS col_id, umi AS value FROM m"
)

EXPRESSION_LAYERS_SQL = _with("""
SELECT m.experiment_id, m.gene_id, m.cell_id, m.umi AS counts, ln(1 + m.umi) AS log_counts,
       m.umi * n / sfs.log_sum AS pareto, log2(1 + m.umi / sfs.size_factor_scaled) AS log_normalized
FROM m JOIN sfs USING (experiment_id, cell_id), n
""")

PREVIEW_SQL = _with("""
SELECT m.experiment_id, m.gene_id, m.cell_id, m.umi * n / cs.log_sum AS normalized
FROM m JOIN cs USING (experiment_id, cell_id), n
WHERE m.gene_id IN (SELECT gene_id FROM genes ORDER BY gene_id LIMIT 5)
""")

ADJUSTED_RAND_INDEX_SQL = """
WITH lab AS (
  SELECT experiment_id, lower(regexp_replace(group_name, '[\\s\\x{00A0}]+', '', 'g')) AS g, trim(sample_name) AS s
  FROM cells WHERE group_name IS NOT NULL AND sample_name IS NOT NULL
),
ct AS (SELECT experiment_id, g, s, count(*)::DOUBLE AS c FROM lab GROUP BY ALL),
t AS (
  SELECT experiment_id, sum(c) AS N, sum(c * (c - 1) / 2) AS I FROM ct GROUP BY experiment_id
),
a AS (SELECT experiment_id, sum(x * (x - 1) / 2) AS A FROM (SELECT experiment_id, g, sum(c) AS x FROM ct GROUP BY ALL) GROUP BY experiment_id),
b AS (SELECT experiment_id, sum(x * (x - 1) / 2) AS B FROM (SELECT experiment_id, s, sum(c) AS x FROM ct GROUP BY ALL) GROUP BY experiment_id),
z AS (SELECT t.experiment_id, N, I, A, B, A * B / (N * (N - 1) / 2) AS E FROM t JOIN a USING (experiment_id) JOIN b USING (experiment_id))
SELECT experiment_id, N::BIGINT AS n_cells,
       CASE WHEN (A + B) / 2 - E = 0 THEN 1.0 ELSE (I - E) / ((A + B) / 2 - E) END AS ari
FROM z WHERE N >= 2
"""

_RELEASES_CTE = """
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
byrel AS (SELECT experiment_id, release_no, cell_id, gene_id, umi FROM ranked WHERE rn = 1),
both_rel AS (
  SELECT experiment_id FROM byrel WHERE release_no IN (1, 2)
  GROUP BY experiment_id HAVING count(DISTINCT release_no) = 2
),
ra AS (SELECT experiment_id, gene_id, cell_id, umi AS a FROM byrel WHERE release_no = 1 AND umi > 0
       AND experiment_id IN (SELECT experiment_id FROM both_rel)),
rb AS (SELECT experiment_id, gene_id, cell_id, umi AS b FROM byrel WHERE release_no = 2 AND umi > 0
       AND experiment_id IN (SELECT experiment_id FROM both_rel)),
d AS (
  SELECT coalesce(ra.experiment_id, rb.experiment_id) AS experiment_id,
         coalesce(ra.gene_id, rb.gene_id) AS gene_id,
         coalesce(ra.cell_id, rb.cell_id) AS cell_id,
         coalesce(a, 0.0) AS a, coalesce(b, 0.0) AS b
  FROM ra FULL JOIN rb ON ra.experiment_id = rb.experiment_id AND ra.gene_id = rb.gene_id AND ra.cell_id = rb.cell_id
),
dd AS (SELECT *, CASE WHEN a = 0 THEN (b - a) * 100 ELSE (b - a) / a * 100 END AS delta FROM d)
"""

PERCENT_DELTA_SQL = _RELEASES_CTE + "SELECT experiment_id, gene_id, cell_id, a, b, delta FROM dd"

PERCENT_DELTA_SUMMARY_SQL = _RELEASES_CTE + """
, grid AS (
  SELECT experiment_id, count(*) * (SELECT count(*) FROM genes) AS n_entries
  FROM cells WHERE experiment_id IN (SELECT experiment_id FROM both_rel) GROUP BY experiment_id
)
SELECT grid.experiment_id, grid.n_entries::BIGINT AS n_entries,
       greatest(coalesce(max(delta), 0), 0) AS max_delta,
       coalesce(sum(delta), 0) / grid.n_entries AS mean_delta,
       greatest(coalesce(max(abs(delta)), 0), 0) AS max_abs_delta,
       coalesce(sum(abs(delta)), 0) / grid.n_entries AS mean_abs_delta
FROM grid LEFT JOIN dd USING (experiment_id)
GROUP BY grid.experiment_id, grid.n_entries
"""

