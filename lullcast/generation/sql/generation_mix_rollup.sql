-- uses: hourly_generation
with produced as (
    select *, timezone('Europe/Brussels', hour_start)::date as local_day,
        date_trunc('month', local_day)::date as month_start
    from hourly_generation
    where series <> 'hydro_pumped_storage_consumption'
)
select
    case grouping(zone, month_start, local_day)
        when 0 then 'day' when 1 then 'month' when 3 then 'zone' else 'all'
    end as grain,
    zone, month_start, local_day,
    ifnull(sum(mean_mw), 0) as total_mwh,
    ifnull(sum(mean_mw) filter (series like 'wind%'), 0) as wind_mwh,
    ifnull(sum(mean_mw) filter (series = 'solar'), 0) as solar_mwh,
    ifnull(sum(mean_mw) filter (series like 'fossil%'), 0) as fossil_mwh,
    (wind_mwh + solar_mwh) / nullif(total_mwh, 0) as wind_solar_share
from produced
group by rollup (zone, month_start, local_day)
