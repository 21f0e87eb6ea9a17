-- uses: forecast_outcomes
select
    p.zone, p.valid_time, p.ingest_ts, p.lead_day, p.capacity_factor,
    count(e.combined) as history_pairs, ifnull(avg(e.combined), 0) as recent_bias,
    least(1, greatest(0, p.capacity_factor - recent_bias)) as corrected_factor
from power_forecast as p
left join forecast_outcomes as e
    on e.zone = p.zone and e.lead_day = p.lead_day
    and timezone('UTC', e.valid_time)::date
        between timezone('UTC', p.ingest_ts)::date - 8 and timezone('UTC', p.ingest_ts)::date - 2
where p.lead_day >= 0
group by p.zone, p.valid_time, p.ingest_ts, p.lead_day, p.capacity_factor
