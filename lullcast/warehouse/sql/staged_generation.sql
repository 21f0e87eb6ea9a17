select
    zone, valid_time, ingest_ts, ingest_date,
    columns('^(biomass|fossil_.*|geothermal|hydro_pumped_storage)_actual_aggregated$') as "\1_mw",
    hydro_pumped_storage_actual_consumption as hydro_pumped_storage_consumption_mw,
    hydro_run_of_river_and_poundage_actual_aggregated as hydro_run_of_river_mw,
    columns('^(hydro_water_reservoir|other.*|solar|waste|wind_.*)_actual_aggregated$') as "\1_mw"
from raw_generation
