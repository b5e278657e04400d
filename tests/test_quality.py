"""Quality control of cells and genes, and bulk profiles, against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from countmatrix.functions.columns import group_label, sample_label
from countmatrix.plans import quality
from countmatrix.plans.triplet import load_matrices, pareto_normalized


@pytest.fixture(scope="module")
def matrices(spark, small_dir):
    return load_matrices(spark, small_dir)


def test_cell_flags(spark, small_dir, matrices):
    got = quality.cell_qc_flags(spark, small_dir).toPandas()
    assert len(got) == matrices.cells.count() and got["cell_id"].is_unique
    symbols = matrices.genes.toPandas().set_index("gene_id")["symbol"].str.lower()
    entries = matrices.entries.toPandas()
    total = entries.groupby("cell_id")["value"].sum().reindex(got["cell_id"], fill_value=0).to_numpy()
    mito = entries[entries["gene_id"].map(symbols).str.startswith("mt-")].groupby("cell_id")["value"].sum()
    share = mito.reindex(got["cell_id"], fill_value=0).to_numpy() / np.where(total == 0, np.nan, total)
    np.testing.assert_allclose(got["mt_share"].astype(float), share)
    flagged = 0
    for flag, v in (("low_library_size", np.log1p(total)), ("few_genes", np.log1p(got["n_detected"])), ("high_mt_share", -share)):
        v = pd.Series(np.asarray(v, float))
        center = v.groupby(got["experiment_id"]).transform("median")
        spread = (v - center).abs().groupby(got["experiment_id"]).transform("median")
        assert (got[flag] == (v < center - 3 * 1.4826 * spread)).all()
        flagged += got[flag].sum()
    assert 0 < flagged < len(got)


def test_gene_panel(spark, small_dir, matrices):
    got = quality.gene_panel_qc(spark, small_dir).toPandas().set_index("gene_id").sort_index()
    cells = matrices.cells.toPandas()["cell_id"]
    y = pareto_normalized(matrices).toPandas().pivot(index="gene_id", columns="cell_id", values="normalized")
    y = y.reindex(index=got.index, columns=cells)
    np.testing.assert_allclose(got["detection_rate"], y.notna().mean(axis=1))
    np.testing.assert_allclose(got["mean"], y.fillna(0).mean(axis=1))
    np.testing.assert_allclose(got["variance"], y.fillna(0).var(axis=1), rtol=1e-9)
    lowered = got["symbol"].str.lower()
    assert (got["is_repeated_symbol"] == lowered.duplicated(keep=False)).all()
    assert (got["is_mitochondrial"] == lowered.str.startswith("mt-")).all()


def test_bulk_profiles(spark, small_dir, matrices):
    got = quality.pseudobulk_counts(spark, small_dir).toPandas()
    profile = ["experiment_id", "sample", "group_label"]
    np.testing.assert_allclose(got.groupby(profile)["per_million"].sum(), 1e6)
    named = matrices.cells.where("sample_name is not null and group_name is not null").select(
        "cell_id", sample_label("sample_name").alias("sample"), group_label("group_name").alias("group_label")).toPandas()
    want = matrices.entries.toPandas().merge(named, on="cell_id").groupby([*profile, "gene_id"])["value"].sum()
    np.testing.assert_allclose(got.set_index([*profile, "gene_id"])["umi"].sort_index(), want.sort_index())


def test_stored_values_are_near(spark, small_dir):
    rows = quality.compare_with_stored_values(spark, small_dir).collect()
    assert len(rows) >= 3
    assert all(0 < r["mean_abs_delta"] < 50 for r in rows)
