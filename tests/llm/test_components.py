"""Connected components against a walk over the same links."""

import random

from shopflow.llm.components import components


def least_reachable(links):
    root = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_components_match_a_walk(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 112)]
    star = [(250, 200 + i) for i in range(12)]
    pairs = [(2000 + 2 * i, 2001 + 2 * i) for i in range(5)]
    mixed = [(a, b) for a, b in ((rng.randrange(300, 330), rng.randrange(300, 330)) for _ in range(25)) if a != b]
    links = chain + star + pairs + mixed + mixed[:4]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["root"] for row in found} == least_reachable(links)


def test_no_links_have_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
