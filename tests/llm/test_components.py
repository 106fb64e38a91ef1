"""Connected components, and labels that further links join."""

import random

from retailflow.llm.components import _joined, connected_components


def _lowest_reachable(links):
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_further_links_join_whole_components(spark):
    draw = random.Random(3)
    links = [(draw.randrange(60), draw.randrange(60, 120)) for _ in range(45)]
    further = [(draw.randrange(150), draw.randrange(150, 170)) for _ in range(20)]
    frames = [spark.createDataFrame(rows, "a bigint, b bigint") for rows in (links, further, [])]
    labels = connected_components(frames[0])
    assert dict(labels.collect()) == _lowest_reachable(links)
    rows = _joined(labels, frames[1]).collect()
    assert dict(rows) == _lowest_reachable(links + further) and len(rows) == len(dict(rows))
    assert dict(_joined(labels, frames[2]).collect()) == _lowest_reachable(links)
