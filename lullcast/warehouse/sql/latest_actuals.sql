-- uses: newest_readings
select zone, valid_time, ingest_ts, actual_wind_mw, actual_solar_mw
from newest_readings
