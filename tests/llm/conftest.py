from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from lurelens.limits import BROADCAST_NUMBERS
from lurelens.llm.exchange import CHUNK_BYTES
from lurelens.llm.jaccard_join import GROUP_MEMBERS
from lurelens.llm.language_model import BROADCAST_MODEL_BYTES
from lurelens.llm.lexical_search import BLOCK_TERMS
from lurelens.llm.permutation_index import SHARD_VECTORS


@pytest.fixture
def tight(tight) -> SparkSession:
    """Extend the low-limit session so the corpus operators also split small inputs into many chunks and shards."""
    limit_overrides = {
        CHUNK_BYTES: 60_000,
        GROUP_MEMBERS: 8,
        BROADCAST_MODEL_BYTES: -1,
        SHARD_VECTORS: 400,
        BLOCK_TERMS: 150,
        BROADCAST_NUMBERS: 20_000,
    }
    for limit, value in limit_overrides.items():
        tight.conf.set(limit.setting, value)
    return tight
