"""Dimensions of the sales mart: city, employee, product, item-group bridge and customer.

Type 1 dimensions are rebuilt from the raw tables on every load.  Their surrogate keys
are dense and follow the business key, so a rebuild from the same input gives the same
keys.  Lookup tables (code lists, countries, states, people, items) have a fixed size;
the planner broadcasts them from their measured size and falls back to a shuffle join
otherwise, so no join here assumes a size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.clean import conform, fill_defaults
from starmart.operators.keys import add_unknown_member, assign_keys
from starmart.operators.scd import ScdSpec, change_hash, history_from_snapshots, scd_merge
from starmart.plans.staging import clean_customers, codes
from starmart.sources.sinks import materialize

DIM_CITY_COLUMNS = (
    "city_key", "city_id", "city_name", "state_province_code", "state_province_name", "sales_territory",
    "country_name", "formal_name", "continent", "region", "subregion", "latitude", "longitude",
    "latest_recorded_population",
)
DIM_EMPLOYEE_COLUMNS = ("employee_key", "person_id", "full_name", "preferred_name", "is_employee", "is_salesperson")
DIM_STOCK_ITEM_COLUMNS = (
    "stock_item_key", "stock_item_id", "stock_item_name", "color_name", "brand", "size", "selling_package",
    "buying_package", "supplier_name", "lead_time_days", "quantity_per_outer", "is_chiller_stock", "barcode",
    "tax_rate", "unit_price", "recommended_retail_price", "typical_weight_per_unit",
)
DIM_CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "customer_name", "bill_to_customer_id", "bill_to_customer_name",
    "customer_category_name", "buying_group_name", "primary_contact_name", "delivery_method_name",
    "delivery_city_id", "delivery_city_name", "delivery_state_province", "credit_limit", "payment_days",
    "account_opened_date", "standard_discount_percentage", "is_on_credit_hold", "phone_number", "website_url",
    "delivery_address_line", "scd_hash", "effective_start_date", "effective_end_date", "is_current",
    "loaded_run_id", "loaded_at",
)
# Attributes overwritten on every version of a customer (Type 1).
CUSTOMER_TYPE1 = (
    "customer_name", "bill_to_customer_id", "bill_to_customer_name", "primary_contact_name",
    "delivery_method_name", "credit_limit", "payment_days", "account_opened_date",
    "standard_discount_percentage", "is_on_credit_hold", "phone_number", "website_url", "delivery_address_line",
)
# Attributes whose change opens a new version (Type 2), in hash order.
CUSTOMER_TYPE2 = ("customer_category_name", "buying_group_name", "delivery_city_id")

CUSTOMER_SPEC = ScdSpec(
    business_key="customer_id",
    surrogate_key="customer_key",
    columns=DIM_CUSTOMER_COLUMNS,
    tracked=CUSTOMER_TYPE2,
    overwritten=CUSTOMER_TYPE1,
    frozen=("delivery_city_name", "delivery_state_province"),
    unknown={"customer_name": "Unknown", "customer_category_name": "Unknown", "buying_group_name": "N/A"},
)


def dim_city(cities: DataFrame, state_provinces: DataFrame, countries: DataFrame) -> DataFrame:
    """City with state, sales territory and country; unmatched parents stay null."""
    c = conform(cities, [("city_id", "id"), ("city_name", "text"), ("state_province_id", "id"),
                         ("latitude", "double"), ("longitude", "double"),
                         ("latest_recorded_population", "int")])
    s = conform(state_provinces, [("state_province_id", "id"), ("state_province_code", "text"),
                                  ("state_province_name", "text"), ("country_id", "id"),
                                  ("sales_territory", "text")])
    k = conform(countries, [("country_id", "id"), ("country_name", "text"), ("formal_name", "text"),
                            ("continent", "text"), ("region", "text"), ("subregion", "text")])
    flat = c.join(s, "state_province_id", "left").join(k, "country_id", "left")
    keyed = assign_keys(flat, ["city_id"], "city_key").select(*DIM_CITY_COLUMNS)
    unknown = {col: "Unknown" for col in ("city_name", "state_province_name", "sales_territory", "country_name",
                                          "formal_name", "continent", "region", "subregion")}
    unknown["state_province_code"] = "N/A"
    return add_unknown_member(keyed, "city_key", unknown)


def dim_employee(people: DataFrame) -> DataFrame:
    """People who are employees or salespeople; a null flag counts as false."""
    p = conform(people, [("person_id", "id"), ("full_name", "text"), ("preferred_name", "text"),
                         ("is_employee", "bool"), ("is_salesperson", "bool")])
    p = fill_defaults(p, {"is_employee": False, "is_salesperson": False})
    staff = p.where(F.col("is_employee") | F.col("is_salesperson"))
    keyed = assign_keys(staff, ["person_id"], "employee_key").select(*DIM_EMPLOYEE_COLUMNS)
    return add_unknown_member(keyed, "employee_key", {
        "full_name": "Unknown", "preferred_name": "Unknown", "is_employee": False, "is_salesperson": False})


def _code_lookup(df: DataFrame, code_lists: DataFrame, list_name: str, on: str, out: str) -> DataFrame:
    names = codes(code_lists, list_name).withColumnsRenamed({"code_id": f"_c_{out}", "code_name": out})
    return df.join(names, df[on] == names[f"_c_{out}"], "left").drop(f"_c_{out}")


def dim_stock_item(stock_items: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Product with colour, selling and buying package and supplier names."""
    i = conform(stock_items, [
        ("stock_item_id", "id"), ("stock_item_name", "text"), ("supplier_id", "id"), ("color_id", "id"),
        ("unit_package_id", "id"), ("outer_package_id", "id"), ("brand", "text"), ("size", "text"),
        ("lead_time_days", "int"), ("quantity_per_outer", "int"), ("is_chiller_stock", "bool"),
        ("barcode", "text"), ("tax_rate", "rate"), ("unit_price", "money"),
        ("recommended_retail_price", "money"), ("typical_weight_per_unit", "rate")])
    i = _code_lookup(i, code_lists, "color", "color_id", "color_name")
    i = _code_lookup(i, code_lists, "package_type", "unit_package_id", "selling_package")
    i = _code_lookup(i, code_lists, "package_type", "outer_package_id", "buying_package")
    i = _code_lookup(i, code_lists, "supplier", "supplier_id", "supplier_name")
    i = fill_defaults(i, {"color_name": "N/A", "brand": "N/A", "size": "N/A", "is_chiller_stock": False})
    keyed = assign_keys(i, ["stock_item_id"], "stock_item_key").select(*DIM_STOCK_ITEM_COLUMNS)
    return add_unknown_member(keyed, "stock_item_key", {
        "stock_item_name": "Unknown", "selling_package": "Unknown", "buying_package": "Unknown",
        "supplier_name": "Unknown", "color_name": "N/A", "brand": "N/A", "size": "N/A",
        "is_chiller_stock": False})


def bridge_stock_item_group(stock_item_groups: DataFrame, dim_stock_item_df: DataFrame,
                            code_lists: DataFrame) -> DataFrame:
    """Item-to-stock-group links resolved to product keys; orphans dropped, repeats kept."""
    links = stock_item_groups.select(F.col("stock_item_id").cast("bigint"), F.col("stock_group_id").cast("bigint"))
    items = dim_stock_item_df.where(F.col("stock_item_key") > 0).select("stock_item_id", "stock_item_key")
    groups = codes(code_lists, "stock_group").withColumnsRenamed(
        {"code_id": "stock_group_id", "code_name": "stock_group_name"})
    return links.join(items, "stock_item_id").join(groups, "stock_group_id") \
                .select("stock_item_key", "stock_group_id", "stock_group_name")


def stage_customers(customers: DataFrame, code_lists: DataFrame, people: DataFrame, cities: DataFrame,
                    state_provinces: DataFrame, extract_no: int | None = None) -> DataFrame:
    """Customer snapshot(s) flattened through their lookups, with the change hash.

    One row per (customer, extract).  The bill-to name comes from the same extract; the
    category defaults to ``'Unknown'`` and the buying group to ``'N/A'``.
    """
    c = clean_customers(customers, extract_no)
    bill_to = c.select(F.col("extract_no").alias("_b_extract"), F.col("customer_id").alias("_b_id"),
                       F.col("customer_name").alias("bill_to_customer_name"))
    c = c.join(bill_to, (c["extract_no"] == bill_to["_b_extract"]) & (c["bill_to_customer_id"] == bill_to["_b_id"]),
               "left").drop("_b_extract", "_b_id")
    c = _code_lookup(c, code_lists, "customer_category", "customer_category_id", "customer_category_name")
    c = _code_lookup(c, code_lists, "buying_group", "buying_group_id", "buying_group_name")
    c = _code_lookup(c, code_lists, "delivery_method", "delivery_method_id", "delivery_method_name")
    contacts = conform(people, [("_p_id", "id", "person_id"), ("primary_contact_name", "text", "full_name")])
    c = c.join(contacts, c["primary_contact_person_id"] == contacts["_p_id"], "left").drop("_p_id")
    city = conform(cities, [("_city_id", "id", "city_id"), ("delivery_city_name", "text", "city_name"),
                            ("_state_id", "id", "state_province_id")])
    state = conform(state_provinces, [("_state_id", "id", "state_province_id"),
                                      ("delivery_state_province", "text", "state_province_name")])
    city = city.join(state, "_state_id", "left").drop("_state_id")
    c = c.join(city, c["delivery_city_id"] == city["_city_id"], "left").drop("_city_id")
    c = fill_defaults(c, {"customer_category_name": "Unknown", "buying_group_name": "N/A"})
    return c.withColumn("scd_hash", change_hash([
        F.col("customer_category_name"), F.col("buying_group_name"),
        F.coalesce(F.col("delivery_city_id").cast("string"), F.lit(""))]))


def extract_loads(customers: DataFrame) -> DataFrame:
    """One row per customer extract: its effective date, run id and load time.

    An extract takes effect the day after the date it was taken; its rows are loaded
    under run id ``extract-<n>`` at the time it was taken.
    """
    per = customers.groupBy(F.col("extract_no").cast("int").alias("extract_no")) \
                   .agg(F.max("extracted_at").cast("timestamp_ntz").alias("loaded_at"))
    return per.select("extract_no", F.date_add(F.to_date("loaded_at"), 1).alias("effective_date"),
                      F.concat(F.lit("extract-"), F.col("extract_no").cast("string")).alias("run_id"), "loaded_at")


def customer_history(customers: DataFrame, code_lists: DataFrame, people: DataFrame, cities: DataFrame,
                     state_provinces: DataFrame) -> DataFrame:
    """The customer dimension after applying every extract in order, built in one pass."""
    staged = stage_customers(customers, code_lists, people, cities, state_provinces)
    return history_from_snapshots(staged, CUSTOMER_SPEC, "extract_no", extract_loads(customers))


def dim_customer_initial(snapshot: DataFrame, run_id: str, loaded_at) -> DataFrame:
    """Initial Type 2 load from one staged extract: history reset, versions from 1900-01-01."""
    return scd_merge(None, snapshot, CUSTOMER_SPEC, effective_date=None, run_id=run_id, loaded_at=loaded_at)


def apply_customer_snapshot(dim: DataFrame, snapshot: DataFrame, effective_date, run_id: str,
                            loaded_at) -> DataFrame:
    """Incremental Type 1 + Type 2 merge of one staged extract into the customer dimension.

    The merge reads the extract several times, so it is stored first.
    """
    return scd_merge(dim, materialize(snapshot, "snapshot"), CUSTOMER_SPEC, effective_date, run_id, loaded_at)


def customer_changes(staged: DataFrame) -> DataFrame:
    """Insert, update and delete rows between each extract and the one numbered before it.

    ``staged`` holds staged rows of every extract.  A customer only in extract E is an
    insert, only in E - 1 a delete, and in both with any staged attribute different
    (null-safe) an update; padding is no difference.  Runs as one full outer join on (customer,
    extract).
    """
    staged = staged.withColumns({f.name: F.trim(f.name) for f in staged.schema if f.dataType == T.StringType()})
    compared = [c for c in staged.columns if c not in ("customer_id", "extract_no", "extracted_at")]
    cur = staged.select("customer_id", "extract_no", *[F.col(c).alias(f"_n_{c}") for c in compared],
                        F.lit(True).alias("_in_new"))
    prev = staged.select("customer_id", (F.col("extract_no") + 1).alias("extract_no"),
                         *[F.col(c).alias(f"_o_{c}") for c in compared], F.lit(True).alias("_in_old"))
    pairs = cur.join(prev, ["customer_id", "extract_no"], "full_outer")
    extracts = staged.select("extract_no").distinct().where(F.col("extract_no") > 1)
    pairs = pairs.join(extracts, "extract_no", "left_semi")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"_n_{c}").eqNullSafe(F.col(f"_o_{c}"))
    kind = F.when(F.col("_in_old").isNull(), "insert").when(F.col("_in_new").isNull(), "delete") \
            .when(differs, "update")
    return pairs.select("customer_id", F.col("extract_no").cast("int"), kind.alias("change_type")) \
                .where(F.col("change_type").isNotNull())


def changed_customers(staged: DataFrame, extract_no: int) -> DataFrame:
    """The staged rows of an extract whose customer is new in it or differs from the extract before.

    In the first of the ``staged`` extracts every customer is new.
    """
    both = staged.where(F.col("extract_no").isin(extract_no - 1, extract_no))
    rows = staged.where(F.col("extract_no") == extract_no)
    if extract_no == 1:
        return rows
    changes = customer_changes(both).where((F.col("extract_no") == extract_no) & (F.col("change_type") != "delete"))
    return rows.join(changes.select("customer_id"), "customer_id", "left_semi")
