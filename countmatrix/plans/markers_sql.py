"""Independent SQL statements of the marker, annotation and merge results, as in ``dense_sql``."""

from countmatrix.plans.dense_sql import DATA_LINES_CTE
from countmatrix.plans.triplet_sql import CURRENT_COUNTS_SQL, LOG_NORMALIZE_SQL

LABELS_CTE = f"""
WITH v AS ({LOG_NORMALIZE_SQL}),
val AS (SELECT experiment_id, gene_id, cell_id, value AS x FROM v),
tcell AS (SELECT c.* FROM cells c JOIN experiments e USING (experiment_id) WHERE e.delivery = 'triplets'),
lab AS (
  SELECT experiment_id, cell_id, lower(regexp_replace(group_name, '[\\s\\x{{00A0}}]', '', 'g')) AS label
  FROM tcell WHERE group_name IS NOT NULL
)
"""

# All labeled cells by gene, zeros written out.
FIND_MARKER_GENES_SQL = LABELS_CTE + """
, seen AS (SELECT DISTINCT experiment_id, gene_id FROM val JOIN lab USING (experiment_id, cell_id)),
grid AS (
  SELECT s.experiment_id, s.gene_id, l.label, coalesce(val.x, 0) AS x, (val.x IS NOT NULL)::INT AS hit
  FROM seen s JOIN lab l USING (experiment_id)
  LEFT JOIN val ON val.experiment_id = s.experiment_id AND val.gene_id = s.gene_id AND val.cell_id = l.cell_id
),
groups AS (SELECT DISTINCT experiment_id, label AS g FROM lab),
compared AS (
  SELECT experiment_id, g AS group_label, gene_id,
    count(*) FILTER (WHERE label = g) AS ni, count(*) FILTER (WHERE label <> g) AS no,
    avg(hit) FILTER (WHERE label = g) AS rate_in, avg(hit) FILTER (WHERE label <> g) AS rate_out,
    avg(x) FILTER (WHERE label = g) AS mean_in, avg(x) FILTER (WHERE label <> g) AS mean_out,
    CASE WHEN count(*) FILTER (WHERE label = g) > 1 THEN var_samp(x) FILTER (WHERE label = g) END AS vi,
    CASE WHEN count(*) FILTER (WHERE label <> g) > 1 THEN var_samp(x) FILTER (WHERE label <> g) END AS vo
  FROM grid JOIN groups USING (experiment_id) GROUP BY ALL
)
SELECT experiment_id, group_label, gene_id, rate_in, rate_out, mean_in, mean_out,
  CASE WHEN vi >= 1e-12 OR vo >= 1e-12 THEN (mean_in - mean_out) / sqrt(vi / ni + vo / no) END AS t
FROM compared WHERE ni >= 2 AND no >= 2
"""

# Correlations over the whole panel, from dense cell and profile columns.
ANNOTATE_CELLS_SQL = LABELS_CTE + """
, g AS (SELECT DISTINCT gene_id FROM genes),
atlas AS (SELECT * FROM lab WHERE experiment_id = 1),
sums AS (SELECT label, gene_id, sum(x) AS x FROM val JOIN atlas USING (experiment_id, cell_id) GROUP BY ALL),
profile AS (
  SELECT a.label, g.gene_id, coalesce(sums.x, 0) / a.n AS p
  FROM (SELECT label, count(*) AS n FROM atlas GROUP BY label) a CROSS JOIN g
  LEFT JOIN sums ON sums.label = a.label AND sums.gene_id = g.gene_id
),
other AS (SELECT experiment_id, cell_id FROM tcell WHERE experiment_id <> 1),
scored AS (
  SELECT o.cell_id, p.label, corr(coalesce(val.x, 0), p.p) AS r
  FROM other o CROSS JOIN profile p LEFT JOIN val ON val.cell_id = o.cell_id AND val.gene_id = p.gene_id
  WHERE p.label IN (SELECT label FROM profile GROUP BY label HAVING max(p) > min(p))
    AND o.cell_id IN (SELECT cell_id FROM val GROUP BY cell_id HAVING count(*) < (SELECT count(*) FROM g) OR max(x) > min(x))
  GROUP BY ALL
),
best AS (SELECT cell_id, arg_max(label, r) AS predicted_label, max(r) AS correlation FROM scored GROUP BY cell_id)
SELECT o.experiment_id, o.cell_id, lab.label AS group_label, best.predicted_label, best.correlation
FROM other o LEFT JOIN lab ON lab.cell_id = o.cell_id LEFT JOIN best ON best.cell_id = o.cell_id
"""

MERGE_DELIVERIES_SQL = "WITH " + DATA_LINES_CTE.strip() + f"""
, sym AS (SELECT symbol, min(gene_id) AS gene_id FROM genes GROUP BY symbol HAVING count(DISTINCT gene_id) = 1),
named AS (
  SELECT ok.experiment_id, ok.row_id, sym.gene_id FROM ok
  JOIN sym ON sym.symbol = regexp_replace(trim(ok.f[1]), '^"(.*)"$', '\\1') WHERE ok.has_gene_column
),
pos AS (SELECT experiment_id, col_index AS col_id, min(cell_id) AS cell_id FROM cells GROUP BY ALL)
SELECT experiment_id, gene_id, cell_id, umi FROM ({CURRENT_COUNTS_SQL})
WHERE experiment_id IN (SELECT experiment_id FROM experiments WHERE delivery = 'triplets')
UNION ALL
SELECT experiment_id, gene_id, cell_id, sum(value) AS umi
FROM ent JOIN named USING (experiment_id, row_id) JOIN pos USING (experiment_id, col_id) GROUP BY ALL
"""
