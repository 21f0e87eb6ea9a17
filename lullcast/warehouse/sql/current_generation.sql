-- uses: newest_readings
select * exclude (ingest_date, actual_wind_mw, actual_solar_mw)
from newest_readings
