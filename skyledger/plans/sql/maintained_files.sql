-- The register's rows for the tables that get upkeep.
FROM table_files
WHERE table_name IN (
    'brz_weather_observations', 'slv_weather_observations', 'fact_weather_observations', 'gld_daily_weather_metrics')
