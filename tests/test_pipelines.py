"""Invariants of the jobs whose output depends on fitted, data-driven choices
(sparse drops, preparations, exploration), checked against brute force or
against the jobs that state each step."""

from __future__ import annotations

import math

import pytest

from compare import duck
from compare import sf
from tabprep.operators.splitting import split_sizes
from tabprep.plans import places, preparation, profiles
from tabprep.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def odd():
    return sf("odd")


def test_sparse_drop_agrees_with_its_screens(spark, odd):
    out = profiles.drop_sparse_properties(spark, odd)
    rows = {r.parcelid for r in profiles.sparse_row_screen(spark, odd).collect() if r.kept}
    cols = [r.column for r in profiles.sparse_column_screen(spark, odd).orderBy("position").collect()
            if r.kept]
    assert out.columns == cols
    assert {r.parcelid for r in out.select("parcelid").collect()} == rows


def check_split(df, key="sale_id"):
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    n = sum(counts.values())
    sizes = split_sizes(n)
    assert counts == {k: v for k, v in sizes.items() if v}
    assert df.select(key).distinct().count() == n


def test_basic_preparation(spark, odd):
    out = preparation.prepare_properties_basic(spark, odd)
    check_split(out)
    pdf = out.toPandas()
    assert (pdf.lot_size < 200000).all()
    assert set(pdf.county.dropna()) <= {"LA", "OC", "VC"}
    assert {"county_OC", "county_VC", "pw_build", "pw_build_encoded", "year_built_binned",
            "bed_and_bath"} <= set(pdf.columns)
    assert ((pdf.pw_build_encoded == 1) == pdf.pw_build).all()
    for c in ["bedrooms", "bathrooms", "area", "tax_value", "tax_amount", "lot_size"]:
        assert pdf[c].notna().all()


def test_full_preparation(spark, odd):
    out = preparation.prepare_properties_full(spark, odd)
    check_split(out)
    pdf = out.toPandas()
    data = pdf.drop(columns=["split"])
    assert not data.isna().any().any(), "complete rows only"
    assert (pdf.unit_count == 1).all()
    assert ((pdf.tax_value_binned.map({"Low": 0, "Med": 1, "High": 2})) == pdf.tax_value_encoded).all()
    lo, med, hi = (pdf[pdf.tax_value_binned == b].tax_value for b in ("Low", "Med", "High"))
    assert lo.max() <= med.min() and med.max() <= hi.min()
    assert pdf.abs_logerror.equals(pdf.logerror.abs())
    assert set(pdf.county) <= {"LA", "OC", "VC"}
    assert str(out.schema["transaction_date"].dataType) == "TimestampNTZType()"
    assert out.schema["zip_code"].dataType.simpleString() == "bigint"


def test_exploration_report(spark, odd):
    report = preparation.explore_properties_basic(spark, odd).toPandas()
    elbow = report[report.section == "elbow_wcss"].sort_values("name").value.tolist()
    assert len(elbow) == 6 and all(a >= b - 1e-9 for a, b in zip(elbow, elbow[1:]))
    assert report[report.section == "selected"].value.sum() == 3


def test_place_clusters_are_fixed_points_near_the_optimum(spark, odd):
    out = places.place_coordinate_clusters(spark, odd).toPandas()
    pts = out[["latitude", "longitude"]].to_numpy()
    means = out.groupby("cluster")[["latitude", "longitude"]].mean().sort_index().to_numpy()
    # Numbered by mean latitude ascending.
    assert list(means[:, 0]) == sorted(means[:, 0])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[range(len(pts)), out.cluster.to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()
    used = duck(odd).execute("SELECT count(*) FROM geo_points WHERE latitude IS NOT NULL "
                             "AND longitude IS NOT NULL").fetchone()[0]
    assert len(out) == used


def test_place_language_clusters_equal_codes(spark, odd):
    out = places.place_language_clusters(spark, odd).toPandas()
    assert (out.cluster == out.language_code).all()
    assert set(out.language) <= {"English", "French", "German"}


def test_place_elbow_is_exact_at_one_and_never_rises(spark, odd):
    curve = places.place_elbow(spark, odd).orderBy("k").toPandas()
    pdf = duck(odd).execute(
        "SELECT latitude, longitude, CASE language WHEN 'English' THEN 0 WHEN 'French' THEN 1 "
        "WHEN 'German' THEN 2 END AS code FROM geo_points").df().dropna()
    total = float(((pdf - pdf.mean()) ** 2).to_numpy().sum())
    assert math.isclose(curve.wcss[0], total, rel_tol=1e-9)
    assert all(a >= b - 1e-6 for a, b in zip(curve.wcss, curve.wcss[1:]))


def test_county_flag_clusters_split_at_the_optimum(spark, odd):
    from tabprep.plans.preparation import county_flag_clusters

    out = county_flag_clusters(spark, odd).toPandas()
    flags = duck(odd).execute("SELECT parcelid, coalesce(fips = 6059, false)::INT AS oc, "
                              "coalesce(fips = 6111, false)::INT AS vc FROM parcel_properties").df()
    merged = out.merge(flags, on="parcelid")
    groups = merged.groupby("cluster")[["oc", "vc"]]
    wcss = float(((merged[["oc", "vc"]] - groups.transform("mean")) ** 2).to_numpy().sum())
    elbow = dict(duck(odd).execute(reference_sql()["county_flag_elbow"]).fetchall())
    assert math.isclose(wcss, elbow[2], rel_tol=1e-9)
    assert merged.groupby(["oc", "vc"]).cluster.nunique().max() == 1
