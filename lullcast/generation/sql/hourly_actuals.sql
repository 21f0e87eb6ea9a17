-- uses: latest_actuals
select zone, date_trunc('hour', valid_time) as hour_start, count(*) as readings,
    avg(actual_wind_mw) as mean_wind_mw, avg(actual_solar_mw) as mean_solar_mw,
    max(ingest_ts) as last_ingest_ts
from latest_actuals
group by all
