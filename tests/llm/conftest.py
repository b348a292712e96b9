import pytest


@pytest.fixture(params=["gathered", "scattered"])
def any_layout(request, set_conf):
    """Run a test with the small-data plan and with the large-data plan (salted, multiple tasks)."""
    if request.param == "scattered":
        set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
        set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
        set_conf("spark.sql.shuffle.partitions", "3")
        set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
