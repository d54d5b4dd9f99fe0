"""Parsing pages in parts, whatever the session's batch size."""

import pyarrow as pa

from hirelens.operators import pages


def test_large_batches_are_read_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"n": list(range(1000))})
    parts = list(pages.small_parts([batch, batch.slice(0, 0), batch.slice(0, 1)]))
    assert max(p.num_rows for p in parts) <= pages.PAGES_AT_ONCE
    assert [n for p in parts for n in p["n"].to_pylist()] == [*range(1000), 0]
