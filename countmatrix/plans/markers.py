"""What sets curated groups of cells apart, and naming new cells by them.

Both jobs work on log-normalized values, where an absent entry is 0.  Sums run over
stored entries only and are centered on their own means; zeros enter through the
number of cells or genes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countmatrix.functions.arrays import scatter_dense
from countmatrix.functions.columns import group_label
from countmatrix.operators import reduce
from countmatrix.operators.matrix import CountMatrices
from countmatrix.operators.stats import CELL_KEY
from countmatrix.plans.cells import labeled_cells, log_normalized
from countmatrix.plans.triplet import load_matrices

ATLAS = 1
SAME_VARIANCE = 1e-12


def squares_with_zeros(stored: Column, mean: Column, variance: Column, n: Column) -> Column:
    """Squared deviations of ``n`` values from their mean, ``stored`` of them given and the others 0."""
    return stored * variance + mean * mean * stored * (n - stored) / n


def marker_genes(values: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare each label's cells with the other labeled cells of their experiment, gene by gene.

    ``values`` has (experiment_id, gene_id, cell_id, value), ``labels``
    (experiment_id, cell_id, label).  One pass gives every label's count, mean and
    squared deviations of a gene; "out" is merged from those of the other labels.
    Labels with fewer than 2 cells in or out are skipped.
    """
    key = ["experiment_id", "gene_id"]
    stats = values.join(labels, CELL_KEY).groupBy(*key, "label").agg(
        F.count("*").cast("double").alias("k"), F.avg("value").alias("mean"), F.var_pop("value").alias("var"))
    by_gene = stats.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("label", F.struct("k", "mean", "var")))).alias("seen"))
    sizes = labels.groupBy("experiment_id", "label").agg(F.count("*").cast("double").alias("n"))
    sizes = sizes.groupBy("experiment_id").agg(F.collect_list(F.struct("label", "n")).alias("labels"))

    def group(g: Column) -> Column:
        seen = F.element_at("seen", g["label"])
        k, mean, var = (F.coalesce(seen[c], F.lit(0.0)) for c in ("k", "mean", "var"))
        return F.struct(g["label"].alias("label"), g["n"].alias("n"), k.alias("k"), (k * mean / g["n"]).alias("mean"),
                        squares_with_zeros(k, mean, var, g["n"]).alias("squares"))

    groups = by_gene.join(sizes, "experiment_id").select(*key, F.transform("labels", group).alias("groups"))
    total = lambda c, f: F.aggregate(c, F.lit(0.0), lambda a, g: a + f(g))
    each = groups.select(*key, "groups", F.explode("groups").alias("own")).withColumn(
        "others", F.filter("groups", lambda g: g["label"] != F.col("own.label")))
    out = each.withColumn("n_out", total("others", lambda g: g["n"])).where("own.n >= 2 and n_out >= 2")
    out = out.withColumn("mean_out", total("others", lambda g: g["n"] * g["mean"]) / F.col("n_out"))
    off = lambda g: g["mean"] - F.col("mean_out")
    var_out = total("others", lambda g: g["squares"] + g["n"] * off(g) * off(g)) / (F.col("n_out") - 1)
    out = out.withColumn("var_in", F.col("own.squares") / (F.col("own.n") - 1)).withColumn("var_out", var_out)
    t = F.when((F.col("var_in") >= SAME_VARIANCE) | (F.col("var_out") >= SAME_VARIANCE),
               (F.col("own.mean") - F.col("mean_out")) / F.sqrt(F.col("var_in") / F.col("own.n") + F.col("var_out") / F.col("n_out")))
    # A label's ranking holds the fixed gene panel.
    order = Window.partitionBy("experiment_id", "group_label").orderBy(F.desc_nulls_last("t"), "gene_id")
    return out.select(
        "experiment_id", F.col("own.label").alias("group_label"), "gene_id", (F.col("own.k") / F.col("own.n")).alias("rate_in"),
        (total("others", lambda g: g["k"]) / F.col("n_out")).alias("rate_out"), F.col("own.mean").alias("mean_in"), "mean_out", t.alias("t"),
    ).withColumn("marker_rank", F.row_number().over(order).cast("int"))


def panel_positions(m: CountMatrices) -> DataFrame:
    """(gene_id, gidx): the place of each gene of the fixed panel in dense arrays."""
    return m.genes.select("gene_id", (F.row_number().over(Window.orderBy("gene_id")) - 1).cast("int").alias("gidx"))


def label_profiles(m: CountMatrices, values: DataFrame, labels: DataFrame) -> DataFrame:
    """(label, loading): each label's mean value of every gene, centered and of length 1; constant profiles are left out."""
    sizes = labels.groupBy("label").agg(F.count("*").alias("n"))
    sums = values.join(labels, CELL_KEY).groupBy("label", "gene_id").agg(F.sum("value").alias("total")).join(sizes, "label")
    placed = sums.join(F.broadcast(panel_positions(m)), "gene_id").groupBy("label").agg(
        F.collect_list(F.struct("gidx", (F.col("total") / F.col("n")).alias("mean"))).alias("means"))
    dense = placed.select("label", scatter_dense(F.col("means.gidx"), F.col("means.mean"), F.lit(m.n_genes)).alias("v"))
    add = lambda c, f: F.aggregate(c, F.lit(0.0), lambda a, v: a + f(v))
    varied = dense.where(F.array_max("v") - F.array_min("v") > 1e-12 * F.greatest(F.array_max("v"), F.lit(1.0)))
    centered = varied.withColumn("mu", add("v", lambda v: v) / m.n_genes).select("label", F.transform("v", lambda v: v - F.col("mu")).alias("v"))
    return centered.withColumn("length", F.sqrt(add("v", lambda v: v * v))).select(
        "label", F.transform("v", lambda v: v / F.col("length")).alias("loading"))


def nearest_profiles(m: CountMatrices, values: DataFrame, cells: DataFrame, profiles: DataFrame) -> DataFrame:
    """(cell_id, predicted_label, correlation): the profile that correlates best with each cell over all genes.

    A cell's dense values exist only within its block, where all profiles are
    multiplied at once.  Cells whose values are all equal are absent.  Ties go to the smaller label.
    """
    own = values.join(cells.select(*CELL_KEY), CELL_KEY, "left_semi").join(F.broadcast(panel_positions(m)), "gene_id")
    k, n = F.count("*").cast("double"), F.lit(float(m.n_genes))
    spread = F.when((k == n) & (F.min("value") == F.max("value")), F.lit(0.0)).otherwise(
        squares_with_zeros(k, F.avg("value"), F.var_pop("value"), n))
    sparse = own.groupBy("cell_id").agg(F.collect_list(F.struct("gidx", "value")).alias("pv"), spread.alias("squares")).where("squares > 0")
    sparse = sparse.checkpoint(eager=True)
    points = sparse.select(F.lit(0).alias("grp"), "cell_id", scatter_dense(F.col("pv.gidx"), F.col("pv.value"), n).alias("x"))
    ranked = profiles.withColumn("component", F.row_number().over(Window.orderBy("label")).cast("int")).checkpoint(eager=True)
    scores = reduce.project(points, ranked.select(F.lit(0).cast("long").alias("grp"), "component", "loading"), "grp", "cell_id", "x")
    close = scores.join(sparse.select(F.col("cell_id").alias("id"), "squares"), "id").groupBy("id").agg(
        F.max(F.struct((F.col("score") / F.sqrt("squares")).alias("correlation"), (-F.col("component")).alias("order"))).alias("best"))
    names = ranked.select((-F.col("component")).alias("order"), F.col("label").alias("predicted_label"))
    return close.select(F.col("id").alias("cell_id"), "best.*").join(names, "order").select("cell_id", "predicted_label", "correlation")


# --- jobs -------------------------------------------------------------------------

def find_marker_genes(spark: SparkSession, root: str) -> DataFrame:
    """Rates, means and t statistic of every gene for each curated group against the others."""
    m = load_matrices(spark, root)
    return marker_genes(log_normalized(m), labeled_cells(m.cells))


def annotate_cells_from_atlas(spark: SparkSession, root: str, atlas: int = ATLAS) -> DataFrame:
    """The atlas group that each cell of the other experiments is most like."""
    m = load_matrices(spark, root)
    values = log_normalized(m).checkpoint(eager=True)
    profiles = label_profiles(m, values, labeled_cells(m.cells.where(F.col("experiment_id") == atlas)))
    cells = m.cells.where(F.col("experiment_id") != atlas)
    label = F.when(F.col("group_name").isNotNull(), group_label("group_name")).alias("group_label")
    return cells.select("experiment_id", "cell_id", label).join(nearest_profiles(m, values, cells, profiles), "cell_id", "left").select(
        "experiment_id", "cell_id", "group_label", "predicted_label", "correlation")
