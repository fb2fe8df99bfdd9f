import os

import pytest

from shoplake.session import build_session, shared_root

LANDING = (
    "shop_customers", "customer_addresses", "catalog_products", "sellers", "pay_methods",
    "ship_methods", "shop_orders", "order_lines", "order_payments", "order_returns", "load_log",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shoplake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Uses spark.checkpoint.dir when the environment sets it; otherwise (local
    # mode) a private folder is created for this test session.
    shared_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
