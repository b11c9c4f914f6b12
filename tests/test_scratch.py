"""Tests for the on-disk size of intermediate tables, using synthetic sequences."""

import random
from pathlib import Path
from urllib.parse import urlparse

from commensa.scratch import materialize
from tests.support import dna
from tests.support.compare import create_df


def test_materialized_sequences_use_under_three_bits_per_base(spark):
    rng = random.Random(1)
    reads_df = create_df(
        spark, "sequence string", [(dna.random_bases(rng, 250),) for _ in range(2000)]
    )

    files = materialize(reads_df.coalesce(1)).inputFiles()

    assert (
        8 * sum(Path(urlparse(file).path).stat().st_size for file in files)
        < 3 * 250 * 2000
    )
