"""Declared silver tables: columns, types, keys, NOT NULL and length rules.

One spec per table drives validation, typing, constraint reports and
upserts. Lengths are in characters, as the silver DDL declares them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions import parsing


@dataclass(frozen=True)
class TableSpec:
    """A silver table and the landing table it is built from."""

    name: str
    landing: str
    key: str | None
    columns: tuple[tuple[str, str], ...]
    lengths: dict[str, int] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    parsers: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    # Rule for repeated keys inside one batch: "consistent" keeps a key whose
    # lines in its newest batch are all identical; "unique_in_batch" drops
    # every row of a key that occurs twice in one batch, identical or not.
    resolution: str = "consistent"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that may not be NULL: the key and the declared NOT NULLs."""
        cols = ([self.key] if self.key else []) + [c for c in self.not_null if c != self.key]
        return tuple(cols)

    def typed(self) -> list[Column]:
        """Expressions that turn a landing row into a typed silver row."""
        out = []
        for name, dtype in self.columns:
            parse = self.parsers.get(name)
            expr = parse(F.col(name)) if parse else F.col(name).cast(dtype)
            out.append(expr.alias(name))
        return out


CUSTOMERS = TableSpec(
    name="customers",
    landing="shop_customers",
    key="CustomerID",
    columns=(
        ("CustomerID", "string"),
        ("FirstName", "string"),
        ("LastName", "string"),
        ("Email", "string"),
        ("PhoneNumber", "bigint"),
        ("DateOfBirth", "date"),
        ("RegistrationDate", "date"),
        ("PreferredPaymentMethodID", "string"),
        ("LoyaltyTier", "string"),
    ),
    lengths={"CustomerID": 50, "FirstName": 100, "LastName": 100, "Email": 255,
             "PreferredPaymentMethodID": 50},
    not_null=("Email",),
)

ADDRESSES = TableSpec(
    name="addresses",
    landing="customer_addresses",
    key="AddressID",
    columns=(
        ("AddressID", "string"),
        ("CustomerID", "string"),
        ("AddressLine1", "string"),
        ("City", "string"),
        ("State", "string"),
        ("PinCode", "float"),
        ("AddressType", "string"),
    ),
    lengths={"AddressID": 255, "CustomerID": 255, "AddressLine1": 500, "City": 255,
             "State": 255, "AddressType": 255},
    parsers={"PinCode": parsing.parse_pincode},
)

PRODUCTS = TableSpec(
    name="products",
    landing="catalog_products",
    key="Product_ID",
    columns=(
        ("Product_ID", "string"),
        ("Product_Name", "string"),
        ("Product_Category", "string"),
        ("Product_Sub_Category", "string"),
        ("Product_Rating", "double"),
        ("Number_of_product_ratings", "double"),
        ("Discounted_Price", "int"),
        ("Actual_Price", "int"),
    ),
    lengths={"Product_ID": 50, "Product_Name": 255, "Product_Category": 100,
             "Product_Sub_Category": 100},
    not_null=("Product_Name",),
    parsers={
        "Product_Rating": parsing.parse_decimal_text,
        "Number_of_product_ratings": parsing.parse_decimal_text,
        "Discounted_Price": parsing.parse_rupees,
        "Actual_Price": parsing.parse_rupees,
    },
)

VENDORS = TableSpec(
    name="vendors",
    landing="sellers",
    key="VendorID",
    columns=(("VendorID", "string"), ("VendorName", "string")),
    lengths={"VendorID": 50, "VendorName": 255},
)

PAYMENT_METHODS = TableSpec(
    name="payment_methods",
    landing="pay_methods",
    key="PaymentMethodID",
    columns=(("PaymentMethodID", "string"), ("MethodName", "string")),
    lengths={"PaymentMethodID": 50, "MethodName": 255},
)

SHIPPING_METHODS = TableSpec(
    name="shipping_methods",
    landing="ship_methods",
    key="ShippingMethodID",
    columns=(("ShippingMethodID", "string"), ("MethodName", "string"), ("Cost_Rs", "int")),
    lengths={"ShippingMethodID": 50, "MethodName": 255},
)

_ORDER_TIMES = ("OrderDate", "ShippingDate", "ExpectedDeliveryDate", "ActualDeliveryDate")

ORDERS = TableSpec(
    name="orders",
    landing="shop_orders",
    key="OrderID",
    columns=(
        ("OrderID", "string"),
        ("CustomerID", "string"),
        ("OrderDate", "timestamp"),
        ("ShippingDate", "timestamp"),
        ("ExpectedDeliveryDate", "timestamp"),
        ("ActualDeliveryDate", "timestamp"),
        ("ShippingMethodID", "string"),
        ("VendorID", "string"),
    ),
    lengths={"OrderID": 50, "CustomerID": 50, "ShippingMethodID": 50, "VendorID": 50},
    parsers={c: parsing.parse_landing_timestamp for c in _ORDER_TIMES},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    landing="order_lines",
    key="OrderItemID",
    columns=(
        ("OrderItemID", "string"),
        ("OrderID", "string"),
        ("ProductID", "string"),
        ("Quantity", "int"),
    ),
    lengths={"OrderItemID": 50, "OrderID": 50, "ProductID": 50},
    resolution="unique_in_batch",
)

PAYMENTS = TableSpec(
    name="payments",
    landing="order_payments",
    key="PaymentID",
    columns=(
        ("PaymentID", "string"),
        ("OrderID", "string"),
        ("PaymentDate", "timestamp"),
        ("GiftCardUsage", "string"),
        ("GiftCardAmount", "double"),
        ("CouponUsage", "string"),
        ("CouponAmount", "double"),
        ("PaymentMethodID", "string"),
    ),
    lengths={"PaymentID": 50, "OrderID": 50, "GiftCardUsage": 30, "CouponUsage": 30,
             "PaymentMethodID": 50},
    parsers={"PaymentDate": parsing.parse_landing_timestamp},
)

RETURNS = TableSpec(
    name="returns",
    landing="order_returns",
    key=None,
    columns=(("OrderID", "string"), ("Return_reason", "string")),
    lengths={"OrderID": 50, "Return_reason": 500},
    not_null=("OrderID",),
    resolution="keyless",
)

SILVER_SPECS: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (CUSTOMERS, ADDRESSES, PRODUCTS, VENDORS, PAYMENT_METHODS, SHIPPING_METHODS,
                 ORDERS, ORDER_ITEMS, PAYMENTS, RETURNS)
}

SPEC_BY_LANDING: dict[str, TableSpec] = {spec.landing: spec for spec in SILVER_SPECS.values()}

# Declared links between silver tables (child table, column) -> parent table.
SILVER_LINKS = (
    ("orders", "CustomerID", "customers"),
    ("orders", "VendorID", "vendors"),
    ("orders", "ShippingMethodID", "shipping_methods"),
    ("order_items", "OrderID", "orders"),
    ("order_items", "ProductID", "products"),
    ("payments", "OrderID", "orders"),
    ("payments", "PaymentMethodID", "payment_methods"),
    ("returns", "OrderID", "orders"),
    ("addresses", "CustomerID", "customers"),
    ("customers", "PreferredPaymentMethodID", "payment_methods"),
)

# Declared foreign keys between landing tables checked on the first full load.
LANDING_FOREIGN_KEYS = (
    ("order_lines", "OrderID", "shop_orders", "OrderID"),
    ("order_lines", "ProductID", "catalog_products", "Product_ID"),
    ("order_payments", "OrderID", "shop_orders", "OrderID"),
    ("order_returns", "OrderID", "shop_orders", "OrderID"),
    ("customer_addresses", "CustomerID", "shop_customers", "CustomerID"),
)
