-- uses: power_forecast, zone_capacity, latest_actuals
with weather as (
    select distinct on (zone, valid_time) zone, valid_time as hour_start, wind_factor, solar_factor
    from power_forecast
    where lead_day <= 0
    order by ingest_ts desc
), series as (
    select zone, technology, valid_time,
        round(if(technology = 'wind', actual_wind_mw, actual_solar_mw), 6) as mw,
        mw = lag(mw) over w and valid_time <= lag(valid_time) over w + interval 1 hour as continues
    from latest_actuals, (values ('wind'), ('solar')) as technologies (technology)
    window w as (partition by zone, technology order by valid_time)
), flatlines as (
    select zone, technology, min(valid_time) as first_time, max(valid_time) as last_time
    from (
        select *,
            sum(if(continues, 0, 1)) over (partition by zone, technology order by valid_time) as run
        from series
    )
    where mw > 0
    group by zone, technology, run
    having last_time >= first_time + interval 4 hours
), readings as (
    select zone, technology, date_trunc('hour', valid_time) as hour_start,
        if(technology = 'wind', actual_wind_mw, actual_solar_mw)
            / nullif(if(technology = 'wind', wind_mw, solar_mw), 0) as factor
    from latest_actuals
    join zone_capacity using (zone)
    cross join (values ('wind'), ('solar')) as technologies (technology)
    where factor is not null
), reported as (
    select zone, technology, hour_start, avg(factor) as y,
        bool_and(factor between 0 and 1.05) as is_possible
    from readings
    group by all
), hours as (
    select zone, technology, hour_start, y,
        if(technology = 'wind', wind_factor, solar_factor) as x, abs(x) + 0.02 as variance,
        case
            when not is_possible then 'impossible'
            when exists (
                from flatlines as f
                where f.zone = r.zone and f.technology = r.technology
                    and r.hour_start between date_trunc('hour', first_time) and last_time
            ) then 'stuck'
        end as fault
    from reported as r
    left join weather using (zone, hour_start)
), usable as (
    select * from hours where fault is null and x > 0
), rough_fit as (
    select zone, technology, slope,
        greatest(1e-4, 1.4826 * quantile_disc(abs(y - slope * x) / sqrt(variance), 0.5)) as noise
    from (
        select *, quantile_disc(y / x, 0.5) over (partition by zone, technology) as slope
        from usable
    )
    group by all
), plausible as (
    select usable.*
    from usable
    join rough_fit using (zone, technology)
    where abs(y - slope * x) / (noise * sqrt(variance)) <= 4
), first_fit as (
    select zone, technology, slope,
        greatest(1e-4, 1.4826 * quantile_disc(abs(y - slope * x) / sqrt(variance), 0.5)) as noise
    from (
        select *, quantile_disc(y / x, 0.5) over (partition by zone, technology) as slope
        from plausible
    )
    group by all
), typical as (
    select usable.*
    from usable
    join first_fit using (zone, technology)
    where abs(y - slope * x) / (noise * sqrt(variance)) <= 4
), second_fit as (
    select zone, technology, sum(x * y / variance) / sum(x * x / variance) as slope,
        sqrt(greatest(1e-8, avg(y * y / variance) - slope ^ 2 * avg(x * x / variance))) as noise
    from typical
    group by zone, technology
    having count(*) >= 24
)
select
    zone, technology, hour_start, y as actual_factor, slope * x as expected_factor,
    (y - expected_factor) / (noise * sqrt(variance)) as score,
    case
        when fault is not null then fault
        when y < 0.1 * expected_factor then 'outage'
        when y < expected_factor then 'shortfall'
        else 'excess'
    end as kind
from hours
left join second_fit using (zone, technology)
where fault is not null or (abs(score) > 4 and abs(y - expected_factor) > 0.03)
