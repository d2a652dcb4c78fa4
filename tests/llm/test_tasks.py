"""Test slicing and rebatching Arrow record batches by text size."""

import random

import pyarrow as pa
import pytest

from boomgate.llm.tasks import rebatch_by_text_size, slice_text_batches


@pytest.mark.parametrize("rows_per_batch", [1, 7, 1000])
def test_rebatching_is_independent_of_input_batch_size(rows_per_batch):
    rng = random.Random(1)
    texts = [b"x" * rng.choice([0, 1, 10, 30, 500]) for _ in range(300)]
    full_batch = pa.record_batch({"row": range(len(texts)), "text": texts})
    batches = [
        full_batch[:0],
        *(
            full_batch[start : start + rows_per_batch]
            for start in range(0, len(texts), rows_per_batch)
        ),
    ]
    assert list(rebatch_by_text_size(batches, 100)) == list(
        slice_text_batches([full_batch], 100)
    )
    assert not list(rebatch_by_text_size(batches[:1], 100)) and not list(
        rebatch_by_text_size([], 100)
    )
