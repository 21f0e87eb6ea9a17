-- uses: weather_national, latest_actuals
select
    zone, valid_time, w.ingest_ts,
    floor((epoch_us(valid_time) - epoch_us(w.ingest_ts)) / 1e6)::bigint as lead_seconds,
    columns('_weighted$|^total_|^actual_')
from weather_national as w
join latest_actuals using (zone, valid_time)
