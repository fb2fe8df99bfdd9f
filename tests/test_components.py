"""Connected components against a plain search."""

import random

from shoplake.operators.components import hub_components, linked_components


def plain_components(links):
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def test_links_chains_and_stars(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
    links += [(draw.randint(1000, 1200), draw.randint(1000, 1200)) for _ in range(110)] + [(5, 3), (3, 5), (5, 3)]
    rows = spark.createDataFrame(links + [(None, 1), (9, 9)], "a long, b long")
    got = {r.node: r.component for r in linked_components(rows).collect()}
    want = plain_components([(a, b) for a, b in links if a != b])
    assert got == want


def test_hubs_link_their_members(spark):
    draw = random.Random(4)
    rows = [(f"n{draw.randint(10, 80)}", f"h{draw.randint(1, 60)}") for _ in range(110)]
    members = {}
    for n, h in rows:
        members.setdefault(h, []).append(n)
    want = plain_components([(m[0], n) for m in members.values() for n in m])
    got = {r.node: r.component for r in hub_components(spark.createDataFrame(rows, "node string, hub string")).collect()}
    assert got == want


def test_no_links(spark):
    assert linked_components(spark.createDataFrame([], "a long, b long")).count() == 0
