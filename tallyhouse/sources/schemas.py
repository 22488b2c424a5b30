"""Input table schemas, as DDL strings."""

FLIGHTS = """
    flight_id bigint, flight_date date, flight_month int, day_of_week int, airline string,
    flight_number int, origin_airport string, destination_airport string, scheduled_departure int,
    departure_delay double, cancelled int, cancellation_reason string
"""

FLIGHT_CODES = """
    code string, code_type string, description string, city string, state_code string, country string,
    latitude double, longitude double
"""

STORE_SALES = """
    sale_id bigint, sale_date date, store_id bigint, product_id bigint, units bigint, loaded_at timestamp_ntz
"""

PRODUCTS = """
    product_id bigint, product_name string, product_category string, product_cost string, product_price string
"""

STORES = "store_id bigint, store_name string, store_city string, store_location string, store_open_date date"

ORDER_DETAILS = """
    order_details_id bigint, order_id bigint, order_date string, order_time string, item_id bigint
"""

SALES_ORDERS = "order_id bigint, order_date date, fulfillment string, line_items string"

PROMOTIONS = "promo_id string, promo_name string, start_date date, end_date date"

MEMBERS = "user_id bigint, user_name string, manager_name string, created_at date, country_code string"

VIEWINGS = (
    "viewing_id bigint, user_id bigint, view_date date, movie_name string, finished int"
)

LISTINGS = """
    listing_id bigint, listing_name string, host_id bigint, host_since date, host_location string,
    host_response_time string, host_response_rate double, host_acceptance_rate double,
    host_is_superhost string, host_total_listings_count int, host_has_profile_pic string,
    host_identity_verified string, neighbourhood string, district string, city string, latitude double,
    longitude double, property_type string, room_type string, accommodates int, bedrooms int,
    amenities string, price double, minimum_nights int, maximum_nights int, review_scores_rating int,
    review_scores_accuracy int, review_scores_cleanliness int, review_scores_checkin int,
    review_scores_communication int, review_scores_location int, review_scores_value int,
    instant_bookable string
"""

CANDIES = """
    competitorname string, chocolate int, fruity int, caramel int, peanutyalmondy int, nougat int,
    crispedricewafer int, hard int, bar int, pluribus int, sugarpercent double, pricepercent double,
    winpercent double
"""

EVENTS = "event_id bigint, ts timestamp_ntz, event_type string, value double"

SCHEMAS_BY_TABLE = {
    "flights": FLIGHTS,
    "flight_codes": FLIGHT_CODES,
    "store_sales": STORE_SALES,
    "products": PRODUCTS,
    "stores": STORES,
    "order_details": ORDER_DETAILS,
    "sales_orders": SALES_ORDERS,
    "promotions": PROMOTIONS,
    "members": MEMBERS,
    "viewings": VIEWINGS,
    "listings": LISTINGS,
    "candies": CANDIES,
    "events": EVENTS,
}
