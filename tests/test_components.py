import random

import pytest

from glint.operators.components import connected_components


def _smallest_reachable(links):
    least = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("at_once", [5, 1_000_000])
def test_chains_stars_and_repeated_links_equal_brute_force(spark, at_once):
    draw = random.Random(3)
    chain = list(range(-20, 20))
    draw.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1000, n) for n in range(1001, 1030)] * 2
    links += [(draw.randrange(2000, 2060), draw.randrange(2000, 2060)) for _ in range(35)] + [(1 << 62, -(1 << 62))]
    links = [(a, b) for a, b in links if a != b]
    rows = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7), at_once).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == _smallest_reachable(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
