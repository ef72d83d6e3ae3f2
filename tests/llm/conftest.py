from collections.abc import Callable

import pytest

from pairsift.llm.parcels import FAN_OUT_CONF
from pairsift.plans.limits import BROADCAST_BYTES, ROWS_PER_TASK


@pytest.fixture
def many_shards(configure: Callable[[str, object], None]) -> None:
    """Disable broadcasts and lower the limits so records are routed to shards in several stages."""
    configure(BROADCAST_BYTES, 0)
    configure(ROWS_PER_TASK, 1000)
    configure(FAN_OUT_CONF, 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
