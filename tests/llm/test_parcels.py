"""Tests for payload serialization round trips and shard routing with bounded fan-out."""

import numpy as np
import pyarrow as pa
import pytest

from waitmark.llm import parcels
from waitmark.llm.parcels import ShardRouter


def shard_of(first, last, width):
    return (first * 31 + last) % width


@pytest.mark.parametrize(
    ("width", "runs"),
    [
        (1, (1,)),
        (128, (1,)),
        (129, (12, 1)),
        (16_000, (127, 1)),
        (1_000_000, (10_000, 100, 1)),
    ],
)
def test_routes_every_pair_to_its_shard_within_fan_out_limit(width, runs):
    router = ShardRouter.plan({"en": width, "fr": 1}, shard_of)
    assert router.runs == runs
    partitions = {0: np.random.default_rng(0).integers(0, 1 << 30, (2, 20_000))}
    for hop in range(len(runs)):
        splits = [
            {target: pairs[:, idx] for target, idx in router.deal(hop, "en", *pairs)}
            for pairs in partitions.values()
        ]
        assert max(map(len, splits)) <= parcels.FAN_OUT
        partitions = {
            target: pairs for split in splits for target, pairs in split.items()
        }
    assert sum(pairs.shape[1] for pairs in partitions.values()) == 20_000
    assert all(
        (shard_of(*pairs, width) == shard).all() for shard, pairs in partitions.items()
    )


def test_router_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        ShardRouter.plan({"en": 5}, shard_of, fan_out=1)


def test_payload_round_trips_int64_and_float_values():
    ints = np.array([-(1 << 63), -1, 0, (1 << 32) - 1, (1 << 63) - 1])
    floats = np.array([-2.5, 0, 0.125, 1, 3e9])
    first, second = parcels.unpack(parcels.encode_payload("en", 0, 0, ints, floats))
    assert (
        first.tolist() == ints.tolist()
        and parcels.decode_floats(second).tolist() == floats.tolist()
    )


def test_relay_bounds_batches_per_shard_and_passes_other_kinds_through(monkeypatch):
    monkeypatch.setattr(parcels, "LOAD_SIZE", 25)
    shard_kind_pairs = [(0, 1)] * 7 + [(0, 2), (1, 1)]
    rows = [
        parcels.encode_payload("en", shard, kind, np.arange(10)) | {"replica": 0}
        for shard, kind in shard_kind_pairs
    ]
    relayed = parcels.relay(
        [pa.RecordBatch.from_pylist(rows)],
        1,
        lambda _, batch: [[row["shard"] for row in batch]],
    )
    assert list(relayed) == [[0, 0, 0], [0, 0, 0], rows[7], [0], [1]]
