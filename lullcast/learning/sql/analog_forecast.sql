-- uses: forecast_outcomes
with targets as (
    from power_forecast
    qualify ingest_ts = max(ingest_ts) over (partition by zone) and lead_day >= 0
), nearest as (
    select t.zone, t.valid_time, t.ingest_ts, outcome, was_low,
        round(sqrt(
            (ifnull(t.wind_factor, 0) - ifnull(c.wind_factor, 0)) ^ 2
            + (ifnull(t.solar_factor, 0) - ifnull(c.solar_factor, 0)) ^ 2
        ), 9) as distance
    from targets as t
    join forecast_outcomes as c on c.zone = t.zone and c.lead_day = 0 and c.valid_time < t.ingest_ts
    qualify 10 >= row_number() over (
        partition by t.zone, t.valid_time order by distance, c.valid_time desc, c.ingest_ts desc
    )
)
select zone, valid_time, ingest_ts, count(*)::int as analogs,
    avg(outcome) as predicted_factor, avg(was_low::int) as low_probability
from nearest
group by all
