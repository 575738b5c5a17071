"""Test graph algorithms against closed-form solutions and synthetic graphs of known structure."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from playtally.operators import graph
from playtally.operators.graph import connected_components, page_rank
from playtally.plans.affinity import audience_communities, media_audience_communities
from playtally.plans.journeys import media_journey_rank
from playtally.sqltext import duckdb_sql
from tests.builders import event, make_df, make_df_from_tuples
from tests.comparing import connect


def collect_groups(assignments) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def exact_page_rank(nodes, edges) -> dict:
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[source], index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, scores / len(nodes)))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [f"c{i:04}" for i in range(1000)]
    leaves = [f"a{i}" for i in range(300)]
    edges = [*pairwise(chain), *(("hub", leaf) for leaf in leaves)]
    edges += [("x", "y"), ("y", "x"), ("loop", "loop")]
    result_df = connected_components(
        make_df_from_tuples(spark, edges, "source string, target string")
    )
    assert collect_groups(result_df.collect()) == set(
        map(frozenset, [chain, ["hub", *leaves], "xy"])
    )


def test_page_rank_with_cycles_sinks_and_isolated_nodes(spark):
    edges = [
        ("a", "b", 1),
        ("b", "a", 1),
        ("c", "a", 3),
        ("c", "sink", 1),
        ("d", "d", 2),
    ]
    edges += [(f"fan{i}", "a", 1) for i in range(20)]
    nodes = sorted({node for edge in edges for node in edge[:2]} | {"alone"})
    schema = "source string, target string, weight int"
    scores = dict(
        page_rank(
            make_df_from_tuples(spark, [*edges, (None, "alone", 1)], schema)
        ).collect()
    )
    assert scores == pytest.approx(exact_page_rank(nodes, edges), rel=1e-3)


def test_page_rank_avoids_broadcast_joins(spark, monkeypatch, capsys):
    def with_explain(materialize_fn):
        def explain_and_materialize(*dfs):
            # Execute first: only the final plan shows the join strategies chosen by AQE.
            dfs[-1].collect()
            dfs[-1].explain()
            return materialize_fn(*dfs)

        return explain_and_materialize

    for name in ("materialize", "advance"):
        monkeypatch.setattr(graph, name, with_explain(getattr(graph, name)))
    ring = [(node, (node + 1) % 4, 1) for node in range(4)]
    scores_df = page_rank(
        make_df_from_tuples(spark, ring, "source int, target int, weight int")
    )
    assert dict(scores_df.collect()) == pytest.approx(dict.fromkeys(range(4), 0.25))
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_journey_rank_matches_exact_page_rank(spark, data_dir):
    conn = connect(data_dir / "sf0.01")
    edges = [
        row[:3] for row in conn.sql(duckdb_sql("next_media_transitions")).fetchall()
    ]
    nodes = conn.sql(
        "SELECT list(DISTINCT media_id) FROM player_events WHERE watched_percent > 0.01"
        " AND visitor_id IS NOT NULL AND event_timestamp IS NOT NULL"
    ).fetchall()[0][0]
    scores = dict(media_journey_rank(spark, str(data_dir / "sf0.01")).collect())
    assert scores == pytest.approx(exact_page_rank(nodes, edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_communities_recover_synthetic_topics_despite_crawler(spark):
    rng = random.Random(8)
    topics = [[f"{topic}{i}" for i in range(12)] for topic in "abcd"]
    all_media = sum(topics, [])
    events = [event(media_id, "crawler") for media_id in all_media] + [
        event("niche", "hermit")
    ]
    for viewer in range(400):
        played = [*rng.sample(topics[viewer % 4], 4), rng.choice(all_media)]
        events += [event(media_id, f"v{viewer}") for media_id in played]
    events += [event("unplayed", progress=None), event("anonymous", None)]

    rows = audience_communities(make_df(spark, events)).collect()
    assert collect_groups(row[:2] for row in rows) == set(
        map(frozenset, [*topics, ["niche"]])
    )
    assert {row.community_size for row in rows} == {12, 1}


def test_realistic_data_yields_multiple_cohesive_communities(spark, data_dir):
    communities_pdf = media_audience_communities(
        spark, str(data_dir / "sf0.01")
    ).toPandas()
    assert communities_pdf.media_id.is_unique
    assert communities_pdf.community_size.max() < len(communities_pdf) / 3
    assert communities_pdf.cohesion.mean() > 0.8


def test_increasing_weight_chain_converges_quickly_to_contiguous_communities(
    spark, monkeypatch
):
    levels, contract = [], graph._contract
    monkeypatch.setattr(
        graph, "_contract", lambda *args: levels.append(1) or contract(*args)
    )
    edges = [(node, node + 1, 100.0 + node) for node in range(200)]
    result_df = graph.communities(
        make_df_from_tuples(spark, edges, "source int, target int, weight double")
    )
    communities = sorted(map(sorted, collect_groups(result_df.collect())))
    assert sum(communities, []) == list(range(201))
    assert len(levels) <= 10 and 8 <= len(communities) <= 20

    def degree_sum(nodes):
        return sum(weight * ((a in nodes) + (b in nodes)) for a, b, weight in edges)

    for left, right in pairwise(communities):
        assert edges[left[-1]][2] <= degree_sum(left) * degree_sum(right) / degree_sum(
            range(201)
        )
