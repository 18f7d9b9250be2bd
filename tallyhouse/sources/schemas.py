"""Declared schemas of the input tables."""

from functools import cache

from pyspark.sql.types import StructType

from tallyhouse.errors import UnknownTable

COLUMNS = {
    "lookups": """
        lookup_id bigint, kind string, name string, detail string, territory_id string,
        region_id bigint""",
    "products": """
        product_id bigint, product_name string, quantity_per_unit string,
        unit_price decimal(10,2), units_in_stock int, discontinued int, category_id bigint""",
    "product_updates": """
        update_id bigint, staged_at timestamp_ntz, product_id bigint, product_name string,
        quantity_per_unit string, unit_price decimal(10,2), discontinued int,
        category_id bigint""",
    "trade_customers": """
        customer_id string, company_name string, contact_name string, contact_title string,
        city string, country string""",
    "employees": """
        employee_id bigint, first_name string, last_name string, title string, city string,
        country string, reports_to bigint, territory_ids array<string>""",
    "trade_orders": """
        order_id bigint, customer_id string, employee_id bigint, order_date date,
        required_date date, shipped_date date, ship_via bigint, freight decimal(10,2),
        ship_region string, ship_country string""",
    "order_details": """
        order_id bigint, product_id bigint, unit_price decimal(10,2), quantity int,
        discount decimal(10,2)""",
    "order_feed": """
        feed_id bigint, received_at timestamp_ntz, order_id bigint, customer_id string,
        employee_id bigint, order_date string, required_date string, shipped_date string,
        ship_via bigint, freight string""",
    "study_enrolment": """
        participant_id bigint, ethnicity string, family_history int, previous_gdm int, ghp int,
        us_edd date""",
    "study_results": """
        participant_id bigint, diagnosed_gdm int, insulin_metformin string, ogtt_high_10 int,
        hba1c_v3 decimal(5,1), hb_change_percent decimal(5,1), ohd25_v1 decimal(5,1),
        ohd25_v3 decimal(5,1), edd_v1 date, edd_consistent_with_lmp int, still_birth string,
        pre_eclampsia int, birth_weight decimal(4,2), apgar_1_min int,
        birth_injury_fracture int, sample_data string""",
    "intake_records": """
        record_id bigint, received_at timestamp_ntz, record_type string, first_name string,
        last_name string, contact_number string, date_of_birth string, email string,
        hospital_name string, hospital_street string, hospital_city string,
        hospital_pincode string, education string, allergy string, food_preference string,
        cuisine_category string, expected_status string, expected_message string,
        test_type string""",
    "api_calls": """
        call_id bigint, record_id bigint, called_at timestamp_ntz, request_name string,
        vitals string, status int, status_text string, content_type string, body string""",
}


@cache
def declared_schema(table: str) -> StructType:
    """Return the schema of an input table."""
    if table not in COLUMNS:
        raise UnknownTable(f"{table!r} is not a declared input table")
    return StructType.fromDDL(COLUMNS[table])
