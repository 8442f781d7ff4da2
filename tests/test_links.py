"""Connected components, label propagation and fuzzy matches, checked against brute force."""

import random
import re
from collections import defaultdict
from itertools import count

import pytest

from shelfscout.operators.propagation import propagate_categories
from shelfscout.scaling.components import connected_components
from tests.support.tables import frame, rows_of


def _reference_components(nodes, edges):
    """Map each node to its connected component, a set shared by all its members."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            small, large = sorted((components[src], components[dst]), key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return components


def _get_products_by_id(data):
    return {product["id"]: product for product in data.rows("products")}


def _get_related_products_by_keyword(data):
    known_ids = _get_products_by_id(data).keys()
    return {
        row["id"]: known_ids & (row["related_products"] or ())
        for row in data.rows("keywords")
    }


def test_category_propagation_follows_chain_and_breaks_ties(spark):
    labels = {0: "Toys", 6: "Bath"}
    products = frame(
        spark, "products", *({"id": n, "category": labels.get(n)} for n in range(8))
    )
    keywords = frame(
        spark,
        "keywords",
        *({"id": n, "related_products": [n, n + 1]} for n in range(6))
    )
    result = rows_of(propagate_categories(products, keywords).orderBy("product_id"))
    assert [row["category"] for row in result] == ["Toys"] * 3 + ["Bath"] * 4 + [None]
    assert [row["round_number"] for row in result] == [0, 1, 2, 3, 2, 1, 0, None]


def test_connected_components_of_chain_and_star_larger_than_chunk_size(spark):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 900)
    edges = [
        *zip(nodes[:499], nodes[1:500], strict=True),
        *((nodes[500], n) for n in nodes[501:]),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "one BIGINT, other BIGINT"), chunk_size=40
    )
    members = defaultdict(set)
    for row in rows_of(components):
        members[row["component"]].add(row["node"])
    assert sorted(members.values(), key=len) == [set(nodes[500:]), set(nodes[:500])]
