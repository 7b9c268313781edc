"""Model-style jobs checked against their purpose: held-out error, neighbourhoods, profiles."""

from __future__ import annotations

import numpy as np

from clickrank.plans import learn

from .conftest import tables_dir


def test_embeddings_place_session_neighbours_closer(spark):
    from clickrank.operators.sessions import distinct_events, step_counts
    from clickrank.sources.tables import click_feed

    folder = tables_dir("sf0.01")
    vec = {r.page: np.array(r.vector) for r in learn.page_embeddings_from_sessions(spark, folder).collect()}
    steps = step_counts(distinct_events(click_feed(spark, folder))).where("from_page <> to_page")
    top = steps.orderBy("steps", ascending=False).limit(200).collect()

    def cos(a, b):
        return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))

    near = [cos(vec[r.from_page], vec[r.to_page]) for r in top if r.from_page in vec and r.to_page in vec]
    rng = np.random.default_rng(0)
    pages = list(vec)
    rand = [cos(vec[pages[i]], vec[pages[j]]) for i, j in rng.integers(0, len(pages), size=(500, 2)) if i != j]
    assert np.mean(near) > np.mean(rand)


def test_cluster_profiles_follow_dominant_sources(spark):
    rows = learn.referrer_type_clusters(spark, tables_dir("sf0.01")).collect()
    kinds = ("search", "external", "link", "other")
    dominant = [r for r in rows if max(getattr(r, k) for k in kinds) >= 0.8]
    agree = [r for r in dominant if r.profile == max(kinds, key=lambda k: getattr(r, k))]
    assert dominant and len(agree) / len(dominant) >= 0.9


def test_spikes_follow_their_rule(spark):
    rows = learn.traffic_spike_detector(spark, tables_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert r.ratio >= learn.SPIKE_FACTOR and r.zscore > learn.SPIKE_SIGMAS
        assert r.total >= learn.SPIKE_FACTOR * r.baseline
