import random

from shoplens.llm.components import connected_components
from shoplens.llm.staging import Staging


def smallest_reachable(links):
    group = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {(n, g) for n, g in group.items() if n != g}


def components(spark, links):
    df = spark.createDataFrame(links, "node long, other long")
    return {tuple(r) for r in connected_components(df, Staging(df, "test-components")).collect()}


def test_paths_hubs_and_repeated_links(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (300, 300)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(140)]
    rng.shuffle(links)
    assert components(spark, links) == smallest_reachable(links)


def test_no_links_and_null_ends(spark):
    assert components(spark, []) == set()
    assert components(spark, [(None, 1), (2, None), (5, 4)]) == {(5, 4)}
