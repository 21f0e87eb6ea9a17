-- uses: power_forecast
with outlooks as (
    select zone, timezone('UTC', valid_time)::date as target_day, ingest_ts,
        if(round(avg(capacity_factor), 9) < 0.1, 'raised', 'withdrawn') as change_kind,
        avg(capacity_factor) as mean_factor
    from power_forecast
    where lead_day >= 0
    group by all
    having count(*) >= 20
)
from outlooks
qualify change_kind
    <> lag(change_kind, 1, 'withdrawn') over (partition by zone, target_day order by ingest_ts)
