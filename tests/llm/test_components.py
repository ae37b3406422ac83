from collections import Counter

import pytest

from rowferry.llm import components
from rowferry.llm.components import connected_components
from rowferry.operators import joins
from rowferry.sources.frames import create_small_df

EDGE_SCHEMA = "left bigint, right bigint"


@pytest.mark.parametrize("block_links, broadcast_rows", [(1000, 1000), (20, 0)])
def test_chain_star_duplicate_edges_and_self_loop_form_four_components(
    spark, monkeypatch, block_links, broadcast_rows
):
    monkeypatch.setattr(components, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", broadcast_rows)
    chain_edges = [(n * 17 % 61, (n + 1) * 17 % 61) for n in range(60)]
    star_edges = [(100, n) for n in range(101, 200)]
    edges = [*chain_edges, *star_edges, (300, 301), (301, 300), (300, 301), (400, 400)]

    actual = connected_components(create_small_df(spark, edges, EDGE_SCHEMA)).collect()
    labels = dict(actual)
    assert sorted(Counter(component for _, component in actual).values()) == [
        1,
        2,
        61,
        100,
    ]
    assert all(labels[left] == labels[right] for left, right in edges)


def test_empty_graph_has_no_components(spark):
    labels_df = connected_components(create_small_df(spark, [], EDGE_SCHEMA))
    assert labels_df.columns == ["node", "component"] and labels_df.isEmpty()
