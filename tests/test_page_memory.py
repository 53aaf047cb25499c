"""Pages are normalized in chunks to keep worker memory bounded. All markup is synthetic."""

import gc
import tracemalloc

import pyarrow as pa
import pytest

from placefill.functions import tidy
from placefill.queries.catalog import all_queries
from tests.brute_force.results import BruteForceReference
from tests.helpers import assert_rows_equal


def measure_peak_bytes(batches):
    """Return the peak Python and Arrow memory used to normalize the batches, with cyclic GC disabled."""
    gc.disable()
    tracemalloc.start()
    try:
        sizes = [
            (len(chunk), chunk.nbytes)
            for chunk in tidy._normalize_batches(iter(batches))
        ]
        assert sum(page_count for page_count, _ in sizes) == sum(map(len, batches))
        return tracemalloc.get_traced_memory()[1] + max(size for _, size in sizes)
    finally:
        tracemalloc.stop()
        gc.enable()


def test_memory_does_not_grow_with_distinct_link_count():
    pages = [f"<div><a href=/{'rokdam' * 50}/{i}>Stal</a></div>" for i in range(30_000)]
    batches = [
        pa.array(pages[start : start + 3000]) for start in range(0, len(pages), 3000)
    ]
    assert measure_peak_bytes(batches) < 1.5 * measure_peak_bytes(batches[:1])


def test_memory_does_not_grow_with_batch_size():
    page = "<p>" + "Kom naar Rokweg 1 1000 AA te Rokdam. " * 1000
    assert measure_peak_bytes([pa.array([page] * 500)]) < 1.5 * measure_peak_bytes(
        [pa.array([page] * 50)]
    )


@pytest.mark.parametrize(
    "unshown",
    ["<script>{}</script>", "<style>{}</style>", "<!--{}-->", '<img src="data:,{}">'],
)
def test_memory_does_not_grow_with_page_count_for_non_visible_content(unshown):
    pages = [unshown.format(f"{i} {'rokdam ' * 5000}") for i in range(400)]
    assert measure_peak_bytes([pa.array(pages)]) < 1.5 * measure_peak_bytes(
        [pa.array(pages[:40])]
    )


def test_memory_is_linear_in_distinct_unclosed_tag_count():
    tags = [f"<stal{i}@rokdam.example>" for i in range(3000)]
    assert measure_peak_bytes([pa.array(["".join(tags)])]) < 15 * measure_peak_bytes(
        [pa.array(["".join(tags[:300])])]
    )


@pytest.mark.parametrize("name", ["crawl_runs_export", "paged_listing_walk"])
def test_results_are_independent_of_chunk_boundaries(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(tidy, "_PORTION", 1)
    assert_rows_equal(
        all_queries()[name](spark, odd_dir),
        getattr(BruteForceReference(odd_dir), name)(),
    )
