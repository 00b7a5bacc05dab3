"""The queries whose result is also stated in SQL, as (job over a data folder, SQL) pairs, for the tests."""

from urbanflow.plans import (audits, collision_places, collisions, congestion, mobility, ride_sharing, sensors, trip_reports, trips,
                             weather)

QUERIES_WITH_SQL = {
    "rush_hour_borough_revenue": (trip_reports.run_rush_hour_borough_revenue, trip_reports.RUSH_HOUR_BOROUGH_REVENUE_SQL),
    "clean_trips_zones": (trips.run_clean_trips_zones, trips.CLEAN_TRIPS_ZONES_SQL),
    "clean_trips_coords": (trips.run_clean_trips_coords, trips.CLEAN_TRIPS_COORDS_SQL),
    "build_zip_boroughs": (trips.run_build_zip_boroughs, trips.BUILD_ZIP_BOROUGHS_SQL),
    "nearest_zip": (trips.run_nearest_zip, trips.NEAREST_ZIP_SQL),
    "trips_per_zip": (trips.run_trips_per_zip, trips.TRIPS_PER_ZIP_SQL),
    "zip_source_conflicts": (trips.run_zip_source_conflicts, trips.ZIP_SOURCE_CONFLICTS_SQL),
    "zone_lookup_conflicts": (trips.run_zone_lookup_conflicts, trips.ZONE_LOOKUP_CONFLICTS_SQL),
    "drop_repeated_headers": (trips.run_drop_repeated_headers, trips.DROP_REPEATED_HEADERS_SQL),
    "monthly_trips_by_borough": (trip_reports.run_monthly_trips_by_borough, trip_reports.MONTHLY_TRIPS_BY_BOROUGH_SQL),
    "borough_flow_matrix": (trip_reports.run_borough_flow_matrix, trip_reports.BOROUGH_FLOW_MATRIX_SQL),
    "payment_mix_by_month": (trip_reports.run_payment_mix_by_month, trip_reports.PAYMENT_MIX_BY_MONTH_SQL),
    "tip_rate_by_borough": (trip_reports.run_tip_rate_by_borough, trip_reports.TIP_RATE_BY_BOROUGH_SQL),
    "fare_per_mile_by_rate": (trip_reports.run_fare_per_mile_by_rate, trip_reports.FARE_PER_MILE_BY_RATE_SQL),
    "airport_trips_by_month": (trip_reports.run_airport_trips_by_month, trip_reports.AIRPORT_TRIPS_BY_MONTH_SQL),
    "congestion_surcharge_by_month": (trip_reports.run_congestion_surcharge_by_month,
                                      trip_reports.CONGESTION_SURCHARGE_BY_MONTH_SQL),
    "daily_trip_counts": (trip_reports.run_daily_trip_counts, trip_reports.DAILY_TRIP_COUNTS_SQL),
    "top_zone_pairs_per_month": (trip_reports.run_top_zone_pairs_per_month, trip_reports.TOP_ZONE_PAIRS_PER_MONTH_SQL),
    "trip_speed_by_hour": (trip_reports.run_trip_speed_by_hour, trip_reports.TRIP_SPEED_BY_HOUR_SQL),
    "late_trip_rows": (trip_reports.run_late_trip_rows, trip_reports.LATE_TRIP_ROWS_SQL),
    "trip_quality_audit": (trip_reports.run_trip_quality_audit, trip_reports.TRIP_QUALITY_AUDIT_SQL),
    "duplicate_trip_rows": (trip_reports.run_duplicate_trip_rows, trip_reports.DUPLICATE_TRIP_ROWS_SQL),
    "clean_collisions": (collisions.run_clean_collisions, collisions.CLEAN_COLLISIONS_SQL),
    "check_crash_dates": (collisions.run_check_crash_dates, collisions.CHECK_CRASH_DATES_SQL),
    "title_case_boroughs": (collisions.run_title_case_boroughs, collisions.TITLE_CASE_BOROUGHS_SQL),
    "format_crash_dates": (collisions.run_format_crash_dates, collisions.FORMAT_CRASH_DATES_SQL),
    "collisions_by_borough_rush_hour": (collisions.run_collisions_by_borough_rush_hour,
                                        collisions.COLLISIONS_BY_BOROUGH_RUSH_HOUR_SQL),
    "monthly_collision_casualties": (collisions.run_monthly_collision_casualties,
                                     collisions.MONTHLY_COLLISION_CASUALTIES_SQL),
    "top_contributing_factors": (collisions.run_top_contributing_factors, collisions.TOP_CONTRIBUTING_FACTORS_SQL),
    "vehicle_type_counts": (collisions.run_vehicle_type_counts, collisions.VEHICLE_TYPE_COUNTS_SQL),
    "dangerous_streets": (collisions.run_dangerous_streets, collisions.DANGEROUS_STREETS_SQL),
    "collision_zip_borough_mismatch": (collisions.run_collision_zip_borough_mismatch,
                                       collisions.COLLISION_ZIP_BOROUGH_MISMATCH_SQL),
    "duplicate_collisions": (collisions.run_duplicate_collisions, collisions.DUPLICATE_COLLISIONS_SQL),
    "collision_geo_audit": (collisions.run_collision_geo_audit, collisions.COLLISION_GEO_AUDIT_SQL),
    "collision_value_counts": (collisions.run_collision_value_counts, collisions.COLLISION_VALUE_COUNTS_SQL),
    "earliest_collisions": (collisions.run_earliest_collisions, collisions.EARLIEST_COLLISIONS_SQL),
    "fill_collision_boroughs": (collision_places.run_fill_collision_boroughs, collision_places.FILL_COLLISION_BOROUGHS_SQL),
    "collisions_by_road_link": (collision_places.run_collisions_by_road_link, collision_places.COLLISIONS_BY_ROAD_LINK_SQL),
    "congestion_episodes": (congestion.run_congestion_episodes, congestion.CONGESTION_EPISODES_SQL),
    "taxi_speed_around_collisions": (congestion.run_taxi_speed_around_collisions, congestion.TAXI_SPEED_AROUND_COLLISIONS_SQL),
    "borough_daily_mobility": (mobility.run_borough_daily_mobility, mobility.BOROUGH_DAILY_MOBILITY_SQL),
    "shared_ride_pairs": (ride_sharing.run_shared_ride_pairs, ride_sharing.SHARED_RIDE_PAIRS_SQL),
    "clean_hourly_weather": (weather.run_clean_hourly_weather, weather.CLEAN_HOURLY_WEATHER_SQL),
    "hourly_trips_with_weather": (weather.run_hourly_trips_with_weather, weather.HOURLY_TRIPS_WITH_WEATHER_SQL),
    "trips_by_precip_band": (weather.run_trips_by_precip_band, weather.TRIPS_BY_PRECIP_BAND_SQL),
    "collisions_by_precip_band": (weather.run_collisions_by_precip_band, weather.COLLISIONS_BY_PRECIP_BAND_SQL),
    "hourly_weather_gaps": (weather.run_hourly_weather_gaps, weather.HOURLY_WEATHER_GAPS_SQL),
    "clean_borough_weather": (weather.run_clean_borough_weather, weather.CLEAN_BOROUGH_WEATHER_SQL),
    "weather_condition_counts": (weather.run_weather_condition_counts, weather.WEATHER_CONDITION_COUNTS_SQL),
    "daily_borough_temperature": (weather.run_daily_borough_temperature, weather.DAILY_BOROUGH_TEMPERATURE_SQL),
    "clean_sensors": (sensors.run_clean_sensors, sensors.CLEAN_SENSORS_SQL),
    "sensor_speed_by_borough_hour": (sensors.run_sensor_speed_by_borough_hour, sensors.SENSOR_SPEED_BY_BOROUGH_HOUR_SQL),
    "slowest_links": (sensors.run_slowest_links, sensors.SLOWEST_LINKS_SQL),
    "stale_sensor_report": (sensors.run_stale_sensor_report, sensors.STALE_SENSOR_REPORT_SQL),
    "sensor_freshness_by_file": (sensors.run_sensor_freshness_by_file, sensors.SENSOR_FRESHNESS_BY_FILE_SQL),
    "sensor_speed_by_weather": (sensors.run_sensor_speed_by_weather, sensors.SENSOR_SPEED_BY_WEATHER_SQL),
    "table_row_counts": (audits.run_table_row_counts, audits.TABLE_ROW_COUNTS_SQL),
    "time_extents": (audits.run_time_extents, audits.TIME_EXTENTS_SQL),
}
