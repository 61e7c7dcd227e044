"""Binary encoding of token ids in training shards."""

import struct
from collections.abc import Sequence

import numpy as np

ID_TYPE = np.dtype("<u4")


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
