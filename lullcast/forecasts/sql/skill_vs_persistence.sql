-- uses: forecast_outcomes
select f.zone, lead_day, count(*) as pairs,
    avg((f.capacity_factor - outcome) ^ 2) as forecast_mse,
    avg((guess.capacity_factor - outcome) ^ 2) as persistence_mse,
    case when persistence_mse >= 1e-18 then 1 - forecast_mse / persistence_mse end as skill
from forecast_outcomes as f
join capacity_factors as guess
    on guess.zone = f.zone
    and timezone('UTC', guess.hour_start)
        = (timezone('UTC', ingest_ts)::date - 2) + timezone('UTC', valid_time)::time
group by f.zone, lead_day
