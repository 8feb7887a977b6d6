"""Every batch job with a reference statement matches it, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from shelfstream.plans import inventory, records, reference_sql as R, reporting, sales

from tests.compare import assert_same, duckdb_over
from tests.conftest import data_root

CASES = {
    "decode_purchase_records": (records.decode_purchase_records, R.DECODE_PURCHASE_RECORDS),
    "decode_catalog_records": (records.decode_catalog_records, R.DECODE_CATALOG_RECORDS),
    "decode_history_records": (records.decode_history_records, R.DECODE_HISTORY_RECORDS),
    "decode_stock_event_records": (records.decode_stock_event_records, R.DECODE_STOCK_EVENT_RECORDS),
    "decode_stock_state_records": (records.decode_stock_state_records, R.DECODE_STOCK_STATE_RECORDS),
    "quarantine_summary": (records.quarantine_summary, R.QUARANTINE_SUMMARY),
    "latest_catalog": (records.latest_catalog, R.LATEST_CATALOG),
    "catalog_as_of": (records.catalog_as_of, R.CATALOG_AS_OF),
    "catalog_price_versions": (records.catalog_price_versions, R.CATALOG_PRICE_VERSIONS),
    "purchase_lines": (sales.purchase_lines, R.PURCHASE_LINES),
    "units_by_product": (sales.units_by_product, R.UNITS_BY_PRODUCT),
    "frequently_bought_together": (sales.frequently_bought_together, R.FREQUENTLY_BOUGHT_TOGETHER),
    "units_by_shop_product": (sales.units_by_shop_product, R.UNITS_BY_SHOP_PRODUCT),
    "units_by_window": (sales.units_by_window, R.UNITS_BY_WINDOW),
    "profit_by_product": (sales.profit_by_product, R.PROFIT_BY_PRODUCT),
    "profit_by_window": (sales.profit_by_window, R.PROFIT_BY_WINDOW),
    "unknown_product_units": (sales.unknown_product_units, R.UNKNOWN_PRODUCT_UNITS),
    "profit_as_of_last_sale": (sales.profit_as_of_last_sale, R.PROFIT_AS_OF_LAST_SALE),
    "running_units": (sales.running_units, R.RUNNING_UNITS),
    "running_units_in_window": (sales.running_units_in_window, R.RUNNING_UNITS_IN_WINDOW),
    "classify_late_lines": (sales.classify_late_lines, R.CLASSIFY_LATE_LINES),
    "lateness_loss_by_product": (sales.lateness_loss_by_product, R.LATENESS_LOSS_BY_PRODUCT),
    "rebuild_profit_history": (sales.rebuild_profit_history, R.REBUILD_PROFIT_HISTORY),
    "running_profit": (sales.running_profit, R.RUNNING_PROFIT),
    "history_in_range": (reporting.history_in_range, R.HISTORY_IN_RANGE),
    "profit_in_range": (reporting.profit_in_range, R.PROFIT_IN_RANGE),
    "profit_by_day": (reporting.profit_by_day, R.PROFIT_BY_DAY),
    "profit_range_report": (reporting.example_profit_range_report, R.PROFIT_RANGE_REPORT),
    "profit_report": (reporting.profit_report, R.PROFIT_REPORT),
    "union_stock_events": (inventory.union_stock_events, R.UNION_STOCK_EVENTS),
    "stock_by_shop": (inventory.stock_by_shop, R.STOCK_BY_SHOP),
    "running_stock": (inventory.running_stock, R.RUNNING_STOCK),
    "generate_stock_events": (inventory.generate_stock_events, R.GENERATE_STOCK_EVENTS),
    "replay_stock_state_cache": (inventory.replay_stock_state_cache, R.REPLAY_STOCK_STATE_CACHE),
    "lookup_product_stock": (inventory.lookup_product_stock, R.LOOKUP_PRODUCT_STOCK),
    "reconcile_stock_state": (inventory.reconcile_stock_state, R.RECONCILE_STOCK_STATE),
    "shop_stock_report": (reporting.shop_stock_report, R.SHOP_STOCK_REPORT),
    "detect_stockouts": (inventory.detect_stockouts, R.DETECT_STOCKOUTS),
    "build_baskets": (inventory.build_baskets, R.BUILD_BASKETS),
    "restock_with_cooldown": (inventory.restock_with_cooldown, R.RESTOCK_WITH_COOLDOWN),
    "stock_state_as_of": (inventory.stock_state_as_of, R.STOCK_STATE_AS_OF),
    "lookup_shop_stock": (inventory.lookup_shop_stock, R.LOOKUP_SHOP_STOCK),
    "stock_state_maps": (inventory.stock_state_maps, R.MAINTAIN_STOCK_STATE),
    "stored_history": (reporting.stored_history, R.EXPORT_PROFIT_HISTORY),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), request.param)
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    assert_same(job(spark, path), con, sql)
