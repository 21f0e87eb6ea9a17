-- uses: report_rows, staged_headers
pivot (
    select zone, instant as valid_time, pulled_at as ingest_ts,
        timezone('UTC', pulled_at)::date as ingest_date, mw,
        case when header in (from staged_headers) or header = 'Nuclear - Actual Aggregated'
            then regexp_replace(lower(header), ' - |[ /-]', '_', 'g')
        end as series
    from report_rows
    where zone in (select zone from bidding_zones)
        and instant >= elapsed_start and instant < window_end and header <> ''
)
on series in (
    'biomass_actual_aggregated', 'fossil_brown_coal_lignite_actual_aggregated',
    'fossil_coal_derived_gas_actual_aggregated', 'fossil_gas_actual_aggregated',
    'fossil_hard_coal_actual_aggregated', 'fossil_oil_actual_aggregated',
    'geothermal_actual_aggregated', 'hydro_pumped_storage_actual_aggregated',
    'hydro_pumped_storage_actual_consumption', 'hydro_run_of_river_and_poundage_actual_aggregated',
    'hydro_water_reservoir_actual_aggregated', 'other_actual_aggregated',
    'other_renewable_actual_aggregated', 'solar_actual_aggregated', 'waste_actual_aggregated',
    'wind_offshore_actual_aggregated', 'wind_onshore_actual_aggregated', 'nuclear_actual_aggregated'
)
using max(mw)
