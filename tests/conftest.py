import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tickwise.session import checkpoint_dir, local_session

    s = local_session(
        cores="*",
        shuffle_partitions=8,
        driver_memory="6g",
        extra_conf={"spark.sql.adaptive.coalescePartitions.minPartitionNum": "1"},
    )
    checkpoint_dir(s, fallback=tempfile.mkdtemp(prefix="tickwise-ckpt-"))
    yield s
    s.stop()
