"""Tests that high-precision and very large amounts are handled without truncation or overflow."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.plans.restaurant import queries as restaurant
from tallyhouse.plans.retail import queries as retail
from tallyhouse.plans.retail.trends import compute_monthly_change
from tallyhouse.plans.web_orders import queries as web_orders
from tests import made_up_tables
from tests.helpers import day, rows


def write_retail_tables(output_dir, prices, units=1):
    """Write product and sales tables in which product ``n`` is sold once, in month ``n + 1``."""
    products = [
        {"product_id": i, "product_price": price} for i, price in enumerate(prices)
    ]
    sales = [
        (i, day(1 + 31 * i), 1, i, units, datetime(2025, 1, 1))
        for i in range(len(prices))
    ]
    return made_up_tables.write(
        output_dir, {"products": products, "store_sales": sales}
    )


@pytest.mark.parametrize(
    ("price", "quantity", "sales"), [(0.0000004, 10_000_000, 4.0), (1e19, 2, 2e19)]
)
def test_json_prices_are_multiplied_without_rounding(
    spark, tmp_path, price, quantity, sales
):
    items_json = json.dumps(
        [
            {
                "product": {"product_name": "a", "product_price": price},
                "quantity": quantity,
            }
        ]
    )
    tables = {
        "sales_orders": [(1, day(1), "Online", items_json)],
        "promotions": [("P", None, day(1), day(1))],
    }
    input_dir = made_up_tables.write(tmp_path, tables)
    for name in (
        "order_items_flat",
        "channel_sales_total",
        "product_monthly_change",
        "promotion_sales",
    ):
        assert getattr(web_orders, name)(
            spark, input_dir
        ).first().sales == pytest.approx(sales, rel=1e-15)


def test_prices_differing_in_seventh_decimal_place_do_not_tie(spark, tmp_path):
    extremes_df = restaurant.menu_price_extremes(
        spark, write_retail_tables(tmp_path, ["$1.0000001", "$1.0000002"])
    )
    assert rows(extremes_df.select("extreme", "product_id")) == [("max", 1), ("min", 0)]


def test_monthly_change_preserves_decimal_precision(spark, tmp_path):
    input_dir = write_retail_tables(
        tmp_path, ["100.000000000001", "100.000000000002"], units=3
    )
    monthly_df = compute_monthly_change(
        spark, f"{input_dir}/store_sales.parquet", f"{input_dir}/products.parquet"
    )
    assert rows(monthly_df.select("monthly_sales", "mom_sales_diff")) == [
        (Decimal("300.000000000003"), None),
        (Decimal("300.000000000006"), Decimal("0.000000000003")),
    ]


def test_nineteen_digit_price_does_not_overflow(spark, tmp_path):
    assert (
        retail.sales_totals(
            spark, write_retail_tables(tmp_path, ["$1" + "0" * 18, "0.25"], units=4)
        )
        .first()
        .total_revenue
        == 4e18
    )


def test_price_exceeding_max_precision_raises_in_totals_but_not_in_checks(
    spark, tmp_path
):
    input_dir = write_retail_tables(tmp_path, ["9" * 40])
    assert (
        retail.retail_key_checks(spark, input_dir)
        .filter("check_name = 'unpriced_product'")
        .first()
        .passed
    )
    with pytest.raises(ValueError, match="40 whole digits"):
        retail.sales_totals(spark, input_dir)
