"""The queries under test, with the reference SQL that defines each exact query's expected result."""

from tallyhouse.plans.candy import queries as candy
from tallyhouse.plans.flights import queries as flights
from tallyhouse.plans.flights import sql as flights_sql
from tallyhouse.plans.listings import queries as listings
from tallyhouse.plans.listings import sql as listings_sql
from tallyhouse.plans.org_chart import queries as org_chart
from tallyhouse.plans.org_chart import sql as org_chart_sql
from tallyhouse.plans.prices import queries as prices
from tallyhouse.plans.prices import sql as prices_sql
from tallyhouse.plans.restaurant import queries as restaurant
from tallyhouse.plans.restaurant import sql as restaurant_sql
from tallyhouse.plans.retail import queries as retail
from tallyhouse.plans.retail import sql as retail_sql
from tallyhouse.plans.viewing import queries as viewing
from tallyhouse.plans.viewing import sql as viewing_sql
from tallyhouse.plans.web_orders import queries as web_orders
from tallyhouse.plans.web_orders import sql as web_orders_sql

EXACT_PLANS = {
    flights.flight_delay_report: flights_sql.REPORT_COUNTS,
    flights.flight_status_model: flights_sql.STATUS_MODEL,
    flights.flight_filter_summary: flights_sql.FILTER_SUMMARY,
    flights.flight_filter_options: flights_sql.FILTER_OPTIONS,
    flights.flight_kpis: flights_sql.HEADLINE,
    flights.flight_monthly_status: flights_sql.MONTHLY_STATUS,
    flights.flight_top_cities: flights_sql.TOP_CITIES,
    flights.airline_delay_rates: flights_sql.AIRLINE_DELAY_RATES,
    flights.cancellations_by_weekday: flights_sql.CANCELLATIONS_BY_WEEKDAY,
    flights.cancellation_reasons: flights_sql.CANCELLATION_REASONS,
    flights.flight_status_share: flights_sql.CROSS_FILTERED_STATUS_SHARE,
    flights.flight_delay_extremes: flights_sql.DELAY_EXTREMES,
    flights.airport_disruption_streaks: flights_sql.DISRUPTION_STREAKS,
    retail.retail_kpi_report: retail_sql.KPI_CARDS,
    retail.kpi_compared_sales: retail_sql.COMPARED_SALES,
    retail.store_locations: retail_sql.LOCATIONS,
    retail.sales_model: retail_sql.SALES_MODEL,
    retail.sales_totals: retail_sql.TOTALS,
    retail.orders_by_category: retail_sql.ORDERS_BY_CATEGORY,
    retail.sales_monthly_summary: retail_sql.HIGH_STREET_MONTHS,
    retail.sales_yoy_kpis: retail_sql.KPIS_OF_ALL_SLICES,
    retail.retail_key_checks: retail_sql.KEY_CHECKS,
    retail.retail_failing_sales: retail_sql.FAILING_SALES,
    retail.monthly_sales_change: retail_sql.MONTHLY_CHANGE,
    retail.store_monthly_sales: retail_sql.BUSIEST_STORE_MONTHLY_CHANGE,
    retail.revenue_date_hierarchy: retail_sql.DATE_HIERARCHY,
    retail.store_running_units: retail_sql.RUNNING_UNITS,
    retail.store_revenue_crossovers: retail_sql.REVENUE_CROSSOVERS,
    retail.sales_corrections_merge: retail_sql.CURRENT_SALES,
    retail.monthly_summary_refresh: retail_sql.CURRENT_MONTHLY_SUMMARY,
    restaurant.restaurant_order_report: restaurant_sql.TOP_ORDERS_SPEND_WITH_TOTALS,
    restaurant.menu_profile: restaurant_sql.MENU_PROFILE,
    restaurant.menu_category_summary: restaurant_sql.CATEGORY_SUMMARY,
    restaurant.menu_price_extremes: restaurant_sql.PRICE_EXTREMES,
    restaurant.order_lines_profile: restaurant_sql.LINES_PROFILE,
    restaurant.order_count: restaurant_sql.ORDER_COUNT,
    restaurant.order_size_profile: restaurant_sql.SIZE_PROFILE,
    restaurant.order_sizes: restaurant_sql.RANKED_ORDERS,
    restaurant.large_orders: restaurant_sql.LARGE_ORDERS,
    restaurant.order_lines_enriched: restaurant_sql.ENRICHED_LINES,
    restaurant.item_popularity: restaurant_sql.ITEM_POPULARITY,
    restaurant.category_popularity: restaurant_sql.CATEGORY_POPULARITY,
    restaurant.dishes_ordered_together: restaurant_sql.DISH_PAIRS,
    restaurant.order_baskets: restaurant_sql.BASKETS,
    restaurant.top_orders: restaurant_sql.TOP_ORDERS,
    restaurant.top_order_lines: restaurant_sql.TOP_ORDER_LINES,
    restaurant.top_order_category_spend: restaurant_sql.TOP_ORDER_SPEND,
    restaurant.top_orders_category_spend: restaurant_sql.TOP_ORDERS_SPEND,
    restaurant.top_orders_breakdown: restaurant_sql.TOP_ORDERS_BREAKDOWN,
    listings.listing_price_report: listings_sql.REPORT_SECTIONS,
    listings.city_listings: listings_sql.CITY_LISTINGS,
    listings.listing_profile: listings_sql.CITY_PROFILE,
    listings.listing_zero_counts: listings_sql.ZERO_COUNTS,
    listings.price_by_neighbourhood: listings_sql.PRICE_BY_NEIGHBOURHOOD,
    listings.neighbourhood_price_ends: listings_sql.NEIGHBOURHOOD_ENDS,
    listings.price_by_capacity: listings_sql.PRICE_BY_CAPACITY,
    listings.listings_by_host_year: listings_sql.PRICE_BY_HOST_YEAR,
    listings.city_capacity_prices: listings_sql.DEAREST_NEIGHBOURHOOD_CAPACITIES,
    listings.amenity_prices: listings_sql.AMENITY_PRICES,
    listings.host_growth_by_city: listings_sql.HOST_GROWTH,
    listings.describe_table: listings_sql.WHOLE_PROFILE,
    web_orders.order_items_flat: web_orders_sql.FLAT_ITEMS,
    web_orders.channel_sales_total: web_orders_sql.ONLINE_TOTAL,
    web_orders.product_monthly_change: web_orders_sql.PRODUCT_MONTHS,
    web_orders.orders_with_promo: web_orders_sql.TAGGED_ORDERS,
    web_orders.orders_without_promo: web_orders_sql.UNPROMOTED_COUNTS,
    web_orders.promotion_lift_report: web_orders_sql.PROMOTION_LIFT,
    web_orders.promotion_sales: web_orders_sql.PROMOTION_RESULTS,
    viewing.viewer_summary: viewing_sql.VIEWER_SUMMARY,
    viewing.viewers_by_last_title: viewing_sql.VIEWERS_OF_LAST_TITLE,
    viewing.first_viewing_per_day: viewing_sql.FIRST_OF_EACH_DAY,
    viewing.streak_days: viewing_sql.STREAK_DAYS,
    viewing.streak_summary: viewing_sql.STREAKS,
    viewing.longest_streaks: viewing_sql.LONGEST_STREAKS,
    viewing.streak_leaderboard: viewing_sql.LEADERBOARD,
    viewing.active_streaks: viewing_sql.ACTIVE_STREAKS,
    prices.moving_averages: prices_sql.MOVING_AVERAGES,
    prices.bull_phase_report: prices_sql.BULL_PHASES,
    prices.golden_crosses: prices_sql.GOLDEN_CROSSES,
    org_chart.org_reporting_chains: org_chart_sql.REPORTING_CHAINS,
    org_chart.org_report_counts: org_chart_sql.REPORT_COUNTS,
    org_chart.org_chart_faults: org_chart_sql.FAULTS,
}

# These queries use approximations, models or random noise, so tests check their properties instead of comparing to SQL.
APPROXIMATE_PLANS = [
    flights.approx_delay_quartiles,
    listings.regulation_impact,
    listings.listing_price_factors,
    listings.approx_table_profile,
    listings.listing_review_segments,
    viewing.approx_monthly_viewers,
    candy.candy_segments,
    candy.candy_pca_variance,
    candy.candy_pca_scores,
    candy.candy_clusters,
    candy.candy_shortlist,
    candy.candy_segment_scoring,
    candy.jitter_columns,
]
