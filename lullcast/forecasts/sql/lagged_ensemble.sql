-- uses: power_forecast
select
    zone, valid_time, ingest_ts, (count(*) over w)::int as members,
    avg(capacity_factor) over w as mean_factor,
    min(capacity_factor) over w as min_factor,
    max(capacity_factor) over w as max_factor,
    avg(is_low::int) over w as low_probability
from power_forecast
where lead_day >= 0
window w as (partition by zone, valid_time order by ingest_ts rows 4 preceding)
