-- uses: forecast_vs_actual
select zone, valid_time, ingest_ts, lead_seconds
from forecast_vs_actual
where valid_time < ingest_ts - interval 24 hours
