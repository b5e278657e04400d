"""Independent SQL statements of what the dense-file jobs return.

Written for an engine with the tables as views (matrix_lines, experiments)
and list functions; they serve as test oracles for the Spark plans.
"""

# Data lines: latest delivery per line key, one trailing carriage return
# removed, header and blank lines skipped, numbered by (file_name, line_no).
DATA_LINES_CTE = """
ex AS (SELECT * FROM experiments WHERE delivery = 'dense'),
ranked AS (
  SELECT ml.*, row_number() OVER (PARTITION BY ml.experiment_id, file_name, line_no
                                  ORDER BY loaded_at DESC, line DESC) AS rn
  FROM matrix_lines ml WHERE ml.experiment_id IN (SELECT experiment_id FROM ex)
),
l1 AS (
  SELECT experiment_id, file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM ranked WHERE rn = 1
),
ff AS (SELECT experiment_id, min(file_name) AS first_file FROM l1 GROUP BY experiment_id),
dl AS (
  SELECT l1.*, ex.delimiter, ex.has_header, ex.has_gene_column, ex.n_cells
  FROM l1 JOIN ex USING (experiment_id) JOIN ff USING (experiment_id)
  WHERE NOT (coalesce(ex.has_header, false) AND l1.file_name = ff.first_file AND l1.line_no = 0)
    AND trim(l1.line) <> ''
),
ix AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY file_name, line_no) - 1 AS row_id FROM dl),
sp AS (SELECT *, string_split(line, delimiter) AS f FROM ix),
cf AS (
  SELECT *, list_transform(CASE WHEN coalesce(has_gene_column, false) THEN f[2:] ELSE f END, lambda x: trim(x)) AS c
  FROM sp
),
rs AS (
  SELECT *, CASE
    WHEN len(c) <> n_cells THEN 'field_count'
    WHEN len(list_filter(c, lambda x: x = '')) > 0 THEN 'empty_field'
    WHEN len(list_filter(c, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0
      THEN 'not_numeric'
    WHEN len(list_filter(c, lambda x: try_cast(x AS DOUBLE) < 0)) > 0 THEN 'negative'
    WHEN len(list_filter(c, lambda x: try_cast(x AS DOUBLE) IS NULL OR isinf(try_cast(x AS DOUBLE))
                               OR isnan(try_cast(x AS DOUBLE)))) > 0 THEN 'not_finite'
  END AS reason
  FROM cf
),
ok AS (SELECT * FROM rs WHERE reason IS NULL),
ent AS (
  SELECT * FROM (
    SELECT experiment_id, row_id, generate_subscripts(c, 1) - 1 AS col_id, unnest(c)::DOUBLE AS value FROM ok
  ) WHERE value <> 0
)
"""


def _with(select: str) -> str:
    return "WITH " + DATA_LINES_CTE.strip() + "\n" + select


INDEX_ROWS_SQL = _with("SELECT experiment_id, file_name, line_no, row_id::BIGINT AS row_id FROM ix")

COUNT_LINE_REJECTS_SQL = _with("""
SELECT experiment_id, file_name, line_no, row_id::BIGINT AS row_id, reason, len(c)::INTEGER AS n_fields
FROM rs WHERE reason IS NOT NULL
""")

INGEST_COUNT_LINES_SQL = _with(
    "SELECT experiment_id, row_id::BIGINT AS row_id, col_id::BIGINT AS col_id, value FROM ent"
)

PARETO_NORMALIZE_DENSE_SQL = _with("""
, nr AS (SELECT experiment_id, count(*)::DOUBLE AS n FROM ok GROUP BY experiment_id),
cs AS (SELECT experiment_id, col_id, sum(ln(1 + value)) AS s FROM ent GROUP BY ALL)
SELECT ent.experiment_id, ent.row_id::BIGINT AS row_id, ent.col_id::BIGINT AS col_id,
       ent.value * nr.n / cs.s AS normalized
FROM ent JOIN cs USING (experiment_id, col_id) JOIN nr USING (experiment_id)
""".replace("\n, nr", ", nr", 1))

LABEL_AXES_SQL = _with("""
SELECT experiment_id, 'row' AS axis, row_id::BIGINT AS idx,
       'Gene' || (row_number() OVER (PARTITION BY experiment_id ORDER BY row_id))::VARCHAR AS name
FROM ok
UNION ALL
SELECT experiment_id, 'col' AS axis, j::BIGINT AS idx, 'Cell' || (j + 1)::VARCHAR AS name
FROM ex, range(0, ex.n_cells) t(j)
""")

INFER_WIDE_SCHEMA_SQL = _with("""
, fv AS (
  SELECT experiment_id, generate_subscripts(f, 1) - 1 AS field_index, unnest(f) AS raw FROM sp
),
v AS (SELECT experiment_id, field_index, regexp_replace(trim(raw), '^"(.*)"$', '\\1') AS v FROM fv),
pos AS (
  SELECT experiment_id, p AS field_index
  FROM (SELECT experiment_id, max(field_index) AS mx FROM v GROUP BY experiment_id), range(0, mx + 1) t(p)
),
agg AS (
  SELECT experiment_id, field_index, count(*) AS n_values,
         bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) BETWEEN -2147483648 AND 2147483647) AS is_int,
         bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) AS is_long,
         bool_and(regexp_full_match(v, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS is_double
  FROM v WHERE v <> '' GROUP BY ALL
)
SELECT pos.experiment_id, pos.field_index::INTEGER AS field_index,
       CASE WHEN n_values IS NULL THEN 'string' WHEN is_int THEN 'int' WHEN is_long THEN 'bigint'
            WHEN is_double THEN 'double' ELSE 'string' END AS inferred_type,
       coalesce(n_values, 0)::BIGINT AS n_values
FROM pos LEFT JOIN agg USING (experiment_id, field_index)
""".replace("\n, fv", ", fv", 1))

MATRIX_SHAPE_SQL = _with("""
SELECT e.experiment_id, e.delivery,
       CASE WHEN e.delivery = 'dense' THEN (SELECT count(*) FROM ok WHERE ok.experiment_id = e.experiment_id)
            ELSE (SELECT count(*) FROM genes) END::BIGINT AS n_rows,
       CASE WHEN e.delivery = 'dense' THEN e.n_cells
            ELSE (SELECT count(*) FROM cells c WHERE c.experiment_id = e.experiment_id) END::BIGINT AS n_cols
FROM experiments e
""")
