"""Round-trip tests for bit-packing bin indices and other small integer codes."""

import numpy as np
import pyarrow as pa
import pytest

from doortime.models import boosting
from doortime.operators import packing
from doortime.schema import FEATURES


@pytest.mark.parametrize("kind", [np.uint8, np.uint16, np.uint32])
@pytest.mark.parametrize("n_rows", [0, 1, 1001])
def test_codes_round_trip_at_every_bit_width(kind, n_rows):
    upper_bounds = 2 ** np.arange(np.iinfo(kind).bits + 1)[:, None]
    codes = (
        np.random.default_rng(0)
        .integers(upper_bounds, size=(len(upper_bounds), n_rows))
        .astype(kind)
    )
    codes[:, :1] = upper_bounds - 1
    unpacked = packing.unpack_codes(
        pa.scalar(packing.pack_codes(codes)).as_buffer(), len(codes)
    )
    np.testing.assert_array_equal(unpacked, codes, strict=True)


def test_block_packs_16_bin_features_into_4_bits_per_value():
    rng = np.random.default_rng(0)
    bins = rng.integers(16, size=(len(FEATURES), 999), dtype=np.uint8)
    block = boosting._Block(3, False, bins, rng.random(999))
    (unpacked,) = boosting._read_blocks([block.packed()])
    assert np.array_equal(unpacked.bins, block.bins) and np.array_equal(
        unpacked.residuals, block.residuals
    )
    assert block.packed()["bins"].nbytes < 0.51 * block.bins.size
