import pytest

from legwork.session import build_session
from legwork.sources.airports import read_hub_zones


@pytest.fixture(scope="session")
def spark():
    """Create a local session with a large UTC offset to catch time-zone-dependent results."""
    session = build_session(
        "legwork tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def zones(spark):
    return read_hub_zones(spark)
