"""The order system's spec: eleven entities snapshotted from its REST API.

Keysets are namespaced ``shop.<concept>.<qualifier>``.  Events name the frame
they are read from; an order line takes its ordered, required and shipped
times from its order's version.
"""

from __future__ import annotations

from pitstar.spec import Spec


def _simple(name: str, concept: str, key: str, extra_hooks=(), events=(), label: str | None = None):
    singular = concept
    hooks = [
        {"name": f"_hook__{singular}__id", "keyset": f"shop.{singular}.id", "expression": key, "primary": True},
        *extra_hooks,
    ]
    return {
        "name": name,
        "key": [key],
        "hooks": hooks,
        "events": [
            *events,
            {"name": f"{label or singular}_record_updated_at", "expression": "_record__updated_at"},
        ],
    }


def _fk(concept: str, column: str, qualifier: str = "id") -> dict:
    return {"name": f"_hook__{concept}__{qualifier}", "keyset": f"shop.{concept}.{qualifier}", "expression": column}


SHOP_ENTITIES = [
    _simple("categories", "category", "category_id", [_fk("category", "category_name", "name")]),
    _simple("customers", "customer", "customer_id", [_fk("customer", "company_name", "name")]),
    _simple("employees", "employee", "employee_id"),
    {
        "name": "employee_territories",
        "key": ["employee_id", "territory_id"],
        "hooks": [_fk("employee", "employee_id"), _fk("territory", "territory_id")],
        "composite_hooks": [
            {"name": "_hook__employee__territory", "hooks": ["_hook__employee__id", "_hook__territory__id"], "primary": True}
        ],
        "events": [{"name": "employee_territory_record_updated_at", "expression": "_record__updated_at"}],
    },
    _simple(
        "orders",
        "order",
        "order_id",
        [_fk("customer", "customer_id"), _fk("employee", "employee_id"), _fk("shipper", "ship_via")],
        [
            {"name": "order_placed_at", "expression": "order_date"},
            {"name": "order_required_at", "expression": "required_date"},
            {"name": "order_shipped_at", "expression": "shipped_date"},
        ],
    ),
    {
        "name": "order_details",
        "key": ["order_id", "product_id"],
        "hooks": [_fk("order", "order_id"), _fk("product", "product_id")],
        "composite_hooks": [
            {"name": "_hook__order__product", "hooks": ["_hook__order__id", "_hook__product__id"], "primary": True}
        ],
        "events": [
            {"name": "product_ordered_at", "expression": "order_date", "source": "orders", "join_on": "_pit_hook__order__id"},
            {"name": "product_required_at", "expression": "required_date", "source": "orders", "join_on": "_pit_hook__order__id"},
            {"name": "product_shipped_at", "expression": "shipped_date", "source": "orders", "join_on": "_pit_hook__order__id"},
            {"name": "order_detail_record_updated_at", "expression": "_record__updated_at"},
        ],
    },
    _simple(
        "products",
        "product",
        "product_id",
        [
            _fk("product", "product_name", "name"),
            _fk("supplier", "supplier_id"),
            _fk("category", "category_id"),
            {"name": "_hook__category__detail", "keyset": "shop.category.id", "expression": "category_id"},
        ],
    ),
    _simple("regions", "region", "region_id", [_fk("region", "region_description", "name")]),
    _simple("shippers", "shipper", "shipper_id", [_fk("shipper", "company_name", "name")]),
    _simple("suppliers", "supplier", "supplier_id", [_fk("supplier", "company_name", "name")]),
    _simple(
        "territories",
        "territory",
        "territory_id",
        [_fk("territory", "territory_description", "name"), _fk("region", "region_id")],
    ),
]


def shop_spec() -> Spec:
    return Spec.from_dicts(SHOP_ENTITIES).validate()


RESOURCES = [e["name"] for e in SHOP_ENTITIES]
