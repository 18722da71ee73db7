"""Tests that packets route every record to its bucket and preserve record order."""

import numpy as np

from tillroll.llm.packets import gather, packet_schema, scatter, build_packets


def test_merges_packets_per_bucket_within_a_task(spark):
    def scatter_batches(batches):
        for batch in batches:
            for chunk in np.array_split(batch["id"].to_numpy(), 120):
                yield scatter(chunk % 3, numbers=chunk, halves=chunk / 2)

    packets = build_packets(
        spark.range(100, numPartitions=1),
        scatter_batches,
        packet_schema("numbers", "halves"),
    ).toArrow()

    assert packets["bucket"].to_pylist() == [0, 1, 2]
    numbers, halves = gather(packets.slice(1, 1), numbers=np.int64, halves=np.float64)
    assert numbers.tolist() == (2 * halves).tolist() == list(range(1, 100, 3))
