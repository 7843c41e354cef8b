"""Model invariants: each fitted model must meet the quality law of its report."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater.plans import embeddings, pricing, recommendations
from tidewater.plans.courses import course_ratings
from tidewater.sources.tables import load


def test_line_price_fit_is_least_squares(spark, sf001):
    fit = pricing.line_price_fit(load(spark, sf001, "lineitem"))
    df = load(spark, sf001, "lineitem").select("l_extendedprice", *pricing.LINE_FEATURES).dropna().toPandas()
    x = np.column_stack([np.ones(len(df)), df[pricing.LINE_FEATURES].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, df.l_extendedprice.to_numpy(), rcond=None)
    got = [fit["intercept"]] + [fit[c] for c in pricing.LINE_FEATURES]
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-6)


def test_part_price_model_near_mean_or_better(spark, sf001):
    pred, _ = pricing.fit_part_price_model(load(spark, sf001, "part"))
    p = pred.toPandas()
    parts = load(spark, sf001, "part").where(~F.col("p_partkey").isin(list(map(int, p.p_partkey)))).toPandas()
    base = parts.p_retailprice.mean()
    assert np.sqrt(((p.label - p.prediction) ** 2).mean()) <= 1.05 * np.sqrt(((p.label - base) ** 2).mean())


def test_kmeans_fixed_point(spark, sf001):
    assigned, report = embeddings.cluster_embeddings(load(spark, sf001, "embeddings"), 10)
    vecs = embeddings.usable_vectors(load(spark, sf001, "embeddings")).toPandas()
    a = assigned.toPandas().merge(vecs, on="vec_id")
    x = np.stack([v.toArray() for v in a.features])
    labels = a.cluster.to_numpy()
    centres = np.stack([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    ids = sorted(set(labels))
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = np.array(ids)[d.argmin(axis=1)]
    assert (d[np.arange(len(x)), [ids.index(c) for c in labels]] <= d.min(axis=1) + 1e-9).all() or (nearest == labels).all()
    sse = d[np.arange(len(x)), [ids.index(c) for c in labels]].sum()
    assert len(ids) <= 10 and abs(sse - report["sse"]) <= 1e-6 * max(1.0, sse)


def test_kmeans_sweep_errors_and_silhouettes(spark, sf001):
    rows, details = embeddings.kmeans_sweep(load(spark, sf001, "embeddings"), ks=(2, 4))
    x = np.stack([v.toArray() for v in embeddings.usable_vectors(load(spark, sf001, "embeddings")).toPandas().features])
    for k, sse, silhouette in rows:
        d = ((x[:, None, :] - np.array(details[k]["centres"])[None, :, :]) ** 2).sum(axis=2)
        labels = d.argmin(axis=1)
        assert sse == pytest.approx(d.min(axis=1).sum())
        # Mean squared distance to a cluster: to its centre, plus the spread around that.
        size = np.bincount(labels, minlength=k)
        mean = d + np.array([d[labels == c, c].mean() for c in range(k)])
        own = mean[np.arange(len(x)), labels] * size[labels] / np.maximum(size[labels] - 1, 1)
        mean[np.arange(len(x)), labels] = np.inf
        other = mean.min(axis=1)
        assert silhouette == pytest.approx(np.mean((other - own) / np.maximum(own, other)), abs=1e-6)


def test_recommendations_ranked(spark, sf001):
    ratings = course_ratings(load(spark, sf001, "chapter_views"), load(spark, sf001, "chapters"))
    recs = recommendations.recommend(ratings, 5).toPandas()
    users, courses = {r[0] for r in ratings.select("user_id").distinct().collect()}, ratings.select("course_id").distinct().count()
    for _, g in recs.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert len(g) == min(5, courses) and g.course_id.is_unique
        assert (np.diff(g.score.to_numpy()) <= 1e-9).all()
    assert set(recs.user_id) == users
