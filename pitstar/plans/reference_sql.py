"""Independent DuckDB statements of what the history jobs return.

They restate the rules in plain SQL over the landing tables (registered as
views under their own names), so tests can compare a Spark job with them.
"""

from __future__ import annotations

# Business columns of each landed resource, in hash order, with their keys.
LANDED_COLUMNS = {
    "categories": ["category_id", "category_name", "description", "picture"],
    "customers": ["customer_id", "company_name", "contact_name", "contact_title", "address", "city", "postal_code", "country", "phone", "fax", "region", "loyalty_tier"],
    "employees": ["employee_id", "last_name", "first_name", "title", "title_of_courtesy", "birth_date", "hire_date", "address", "city", "region", "postal_code", "country", "home_phone", "extension", "photo", "notes", "reports_to", "photo_path"],
    "employee_territories": ["employee_id", "territory_id"],
    "orders": ["order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date", "ship_via", "freight", "ship_name", "ship_address", "ship_city", "ship_postal_code", "ship_country", "ship_region"],
    "order_details": ["order_id", "product_id", "unit_price", "quantity", "discount", "discount__v_double"],
    "products": ["product_id", "product_name", "supplier_id", "category_id", "quantity_per_unit", "unit_price", "units_in_stock", "units_on_order", "reorder_level", "discontinued"],
    "regions": ["region_id", "region_description"],
    "shippers": ["shipper_id", "company_name", "phone"],
    "suppliers": ["supplier_id", "company_name", "contact_name", "contact_title", "address", "city", "postal_code", "country", "phone", "region", "home_page", "fax"],
    "territories": ["territory_id", "territory_description", "region_id"],
}
LANDED_KEYS = {
    "categories": ["category_id"],
    "customers": ["customer_id"],
    "employees": ["employee_id"],
    "employee_territories": ["employee_id", "territory_id"],
    "orders": ["order_id"],
    "order_details": ["order_id", "product_id"],
    "products": ["product_id"],
    "regions": ["region_id"],
    "shippers": ["shipper_id"],
    "suppliers": ["supplier_id"],
    "territories": ["territory_id"],
}


def _versions_sql(resource: str) -> str:
    cols = LANDED_COLUMNS[resource]
    hashed = " || '|' || ".join(f"coalesce(cast({c} as varchar), '_null_')" for c in cols)
    key = " || '|' || ".join(f"cast({k} as varchar)" for k in LANDED_KEYS[resource])
    return f"""
    select '{resource}' as resource, {key} as business_key, sha256({hashed}) as record_hash,
           make_timestamp(cast(round(cast(_load_id as decimal(38,9)) * 1000000) as bigint)) as t, _load_id
    from landing_{resource}"""


def _raw_sql() -> str:
    body = " union all ".join(_versions_sql(r) for r in LANDED_COLUMNS)
    return f"""
with hashed as ({body})
select resource, any_value(business_key) as business_key, record_hash,
       min(t) as loaded_at, arg_min(_load_id, t) as load_id
from hashed group by resource, record_hash"""


RAW_VERSIONS_SQL = _raw_sql()

SCD2_HISTORY_SQL = f"""
with raw as ({RAW_VERSIONS_SQL}),
w as (
  select *, lead(loaded_at) over k as nxt, lag(loaded_at) over k as prv,
         row_number() over k as rn, count(*) over (partition by resource, business_key) as n
  from raw window k as (partition by resource, business_key order by loaded_at, record_hash))
select resource, business_key, record_hash, loaded_at,
       coalesce(nxt, loaded_at) as updated_at,
       coalesce(prv, timestamp '1970-01-01 00:00:00') as valid_from,
       coalesce(nxt, timestamp '9999-12-31 23:59:59') as valid_to,
       cast(n - rn + 1 as bigint) as version,
       cast(case when nxt is null then 1 else 0 end as integer) as is_current
from w"""


def _history_cte(resource: str, cols: list[str]) -> str:
    """History of one resource restricted to ``cols`` (keys included)."""
    every = LANDED_COLUMNS[resource]
    hashed = " || '|' || ".join(f"coalesce(cast({c} as varchar), '_null_')" for c in every)
    key = ", ".join(LANDED_KEYS[resource])
    picked = ", ".join(f"any_value({c}) as {c}" for c in cols)
    return f"""
    (select *, coalesce(lead(loaded_at) over k, loaded_at) as updated_at,
            coalesce(lag(loaded_at) over k, timestamp '1970-01-01 00:00:00') as valid_from,
            coalesce(lead(loaded_at) over k, timestamp '9999-12-31 23:59:59') as valid_to,
            case when lead(loaded_at) over k is null then 1 else 0 end as is_current
     from (select {picked}, h, min(t) as loaded_at
           from (select *, sha256({hashed}) as h,
                        make_timestamp(cast(round(cast(_load_id as decimal(38,9)) * 1000000) as bigint)) as t
                 from landing_{resource})
           group by h)
     window k as (partition by {key} order by loaded_at, h))"""


def _hook(keyset: str, col: str) -> str:
    return f"('shop.{keyset}.id|' || coalesce(cast({col} as varchar), ''))"


def _pit(hook_sql: str) -> str:
    return f"({hook_sql} || '~epoch__valid_from|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'))"


def _leaf_bridge(resource: str, concept: str, key: str) -> str:
    h = _hook(concept, key)
    return f"""
    (select {_pit(h)} as pit, {h} as hk, updated_at, valid_from, valid_to, is_current
     from {_history_cte(resource, [key])})"""


ORDER_LINE_BRIDGE_SQL = f"""
with cust as {_leaf_bridge('customers', 'customer', 'customer_id')},
emp as {_leaf_bridge('employees', 'employee', 'employee_id')},
shp as {_leaf_bridge('shippers', 'shipper', 'shipper_id')},
sup as {_leaf_bridge('suppliers', 'supplier', 'supplier_id')},
cat as {_leaf_bridge('categories', 'category', 'category_id')},
ord_f as (select {_pit(_hook('order', 'order_id'))} as pit, {_hook('order', 'order_id')} as hk,
                 {_hook('customer', 'customer_id')} as c_hk, {_hook('employee', 'employee_id')} as e_hk,
                 {_hook('shipper', 'ship_via')} as s_hk, *
          from {_history_cte('orders', ['order_id', 'customer_id', 'employee_id', 'ship_via'])}),
ord_b as (
  select o.pit as _pit_hook__order__id, o.hk as _hook__order__id,
         c.pit as _pit_hook__customer__id, e.pit as _pit_hook__employee__id, s.pit as _pit_hook__shipper__id,
         greatest(o.updated_at, c.updated_at, e.updated_at, s.updated_at) as updated_at,
         greatest(o.valid_from, c.valid_from, e.valid_from, s.valid_from) as valid_from,
         least(o.valid_to, c.valid_to, e.valid_to, s.valid_to) as valid_to,
         least(o.is_current, c.is_current, e.is_current, s.is_current) as is_current
  from ord_f o
  left join cust c on o.c_hk = c.hk and o.valid_from < c.valid_to and o.valid_to > c.valid_from
  left join emp e on o.e_hk = e.hk and o.valid_from < e.valid_to and o.valid_to > e.valid_from
  left join shp s on o.s_hk = s.hk and o.valid_from < s.valid_to and o.valid_to > s.valid_from),
prd_f as (select {_pit(_hook('product', 'product_id'))} as pit, {_hook('product', 'product_id')} as hk,
                 {_hook('supplier', 'supplier_id')} as s_hk, {_hook('category', 'category_id')} as c_hk, *
          from {_history_cte('products', ['product_id', 'supplier_id', 'category_id'])}),
prd_b as (
  select p.pit as _pit_hook__product__id, p.hk as _hook__product__id,
         s.pit as _pit_hook__supplier__id, c.pit as _pit_hook__category__id,
         greatest(p.updated_at, s.updated_at, c.updated_at) as updated_at,
         greatest(p.valid_from, s.valid_from, c.valid_from) as valid_from,
         least(p.valid_to, s.valid_to, c.valid_to) as valid_to,
         least(p.is_current, s.is_current, c.is_current) as is_current
  from prd_f p
  left join sup s on p.s_hk = s.hk and p.valid_from < s.valid_to and p.valid_to > s.valid_from
  left join cat c on p.c_hk = c.hk and p.valid_from < c.valid_to and p.valid_to > c.valid_from),
line_f as (select {_pit(_hook('order', 'order_id') + " || '~' || " + _hook('product', 'product_id'))} as pit,
                  {_hook('order', 'order_id')} || '~' || {_hook('product', 'product_id')} as hk,
                  {_hook('order', 'order_id')} as o_hk, {_hook('product', 'product_id')} as p_hk, *
           from {_history_cte('order_details', LANDED_COLUMNS['order_details'])})
select 'order_details' as peripheral, l.pit as _pit_hook__order__product, l.hk as _hook__order__product,
       o._pit_hook__order__id, o._pit_hook__customer__id, o._pit_hook__employee__id, o._pit_hook__shipper__id,
       p._pit_hook__product__id, p._pit_hook__supplier__id, p._pit_hook__category__id,
       greatest(l.updated_at, o.updated_at, p.updated_at) as _record__updated_at,
       greatest(l.valid_from, o.valid_from, p.valid_from) as _record__valid_from,
       least(l.valid_to, o.valid_to, p.valid_to) as _record__valid_to,
       least(l.is_current, o.is_current, p.is_current) as _record__is_current
from line_f l
left join ord_b o on l.o_hk = o._hook__order__id and l.valid_from < o.valid_to and l.valid_to > o.valid_from
left join prd_b p on l.p_hk = p._hook__product__id and l.valid_from < p.valid_to and l.valid_to > p.valid_from
"""

_LINE_VALUES = f"""
    (select {_pit(_hook('order', 'order_id') + " || '~' || " + _hook('product', 'product_id'))} as pit,
            unit_price * quantity * (1 - coalesce(cast(discount as double), discount__v_double)) as revenue
     from {_history_cte('order_details', LANDED_COLUMNS['order_details'])})"""
_ORDER_DATES = f"""
    (select {_pit(_hook('order', 'order_id'))} as pit, order_date
     from {_history_cte('orders', ['order_id', 'order_date'])})"""
_ISO_DAY = """cast(coalesce(try_cast(order_date as timestamptz), try_cast(order_date || 'T00:00:00Z' as timestamptz)) at time zone 'UTC' as date)"""

ORDER_REVENUE_SQL = f"""
with b as ({ORDER_LINE_BRIDGE_SQL})
select b._pit_hook__customer__id, b._pit_hook__order__id, d.order_date, sum(v.revenue) as revenue,
       b._record__updated_at, b._record__valid_from, b._record__valid_to, b._record__is_current
from b left join {_LINE_VALUES} v on b._pit_hook__order__product = v.pit
left join {_ORDER_DATES} d on b._pit_hook__order__id = d.pit
group by all"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
with r as ({ORDER_REVENUE_SQL}),
a as (select _pit_hook__customer__id, min({_ISO_DAY}) as first_order_date,
             count(distinct date_trunc('month', {_ISO_DAY})) as active_months, max(revenue) as historical_revenue,
             _record__updated_at, _record__valid_from, _record__valid_to, _record__is_current
      from r group by all)
select _pit_hook__customer__id, first_order_date, active_months, historical_revenue,
       historical_revenue * case when active_months >= 6 then 2.5 when active_months >= 3 then 2.0 else 1.5 end as lifetime_value,
       _record__updated_at, _record__valid_from, _record__valid_to, _record__is_current
from a"""

SCD2_HISTORY_OWN_LOAD_SQL = f"""
with raw as ({RAW_VERSIONS_SQL}),
w as (
  select *, lead(loaded_at) over k as nxt, row_number() over k as rn,
         count(*) over (partition by resource, business_key) as n
  from raw window k as (partition by resource, business_key order by loaded_at, record_hash))
select resource, business_key, record_hash, loaded_at,
       coalesce(nxt, loaded_at) as updated_at,
       case when rn = 1 then timestamp '1970-01-01 00:00:00' else loaded_at end as valid_from,
       coalesce(nxt, timestamp '9999-12-31 23:59:59') as valid_to,
       cast(n - rn + 1 as bigint) as version,
       cast(case when nxt is null then 1 else 0 end as integer) as is_current
from w"""


def _duplicate_keys_sql(resource: str) -> str:
    cols = LANDED_COLUMNS[resource]
    hashed = " || '|' || ".join(f"coalesce(cast({c} as varchar), '_null_')" for c in cols)
    key = " || '|' || ".join(f"cast({k} as varchar)" for k in LANDED_KEYS[resource])
    return f"""
    select '{resource}' as resource, _load_id as load_id, {key} as business_key,
           count(*) as rows, count(distinct sha256({hashed})) as distinct_contents
    from landing_{resource} where {key} is not null
    group by _load_id, {key} having count(*) > 1"""


DUPLICATE_KEY_REPORT_SQL = " union all ".join(_duplicate_keys_sql(r) for r in LANDED_COLUMNS)
