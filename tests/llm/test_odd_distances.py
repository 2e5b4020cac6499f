"""Links between fingerprints an odd number of bits apart."""

from __future__ import annotations

import random

import pytest

from clickpulse.llm import simhash
from clickpulse.llm.components import connected_components


@pytest.mark.parametrize("distance", [1, 3])
def test_crowds_are_linked_at_odd_distances(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "CROWD", 1)
    draw, values = random.Random(distance), set()
    for _ in range(8):
        value = draw.getrandbits(64)
        for _ in range(5):
            values.add(simhash.signed(value))
            value ^= sum(1 << b for b in draw.sample(range(64), draw.choice([distance, distance + 1])))
    label = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if ((a ^ b) % 2**64).bit_count() <= distance:
                    label[a] = label[b] = min(label[a], label[b])
    edges = simhash.close_pairs(spark.createDataFrame([(v,) for v in sorted(values)], "fingerprint long"), distance)
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert {v: found.get(v, v) for v in values} == label
