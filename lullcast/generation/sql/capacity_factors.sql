-- uses: latest_actuals, zone_capacity
select
    zone, date_trunc('hour', valid_time) as hour_start, count(*) as readings,
    avg(actual_wind_mw) as mean_wind_mw, avg(actual_solar_mw) as mean_solar_mw,
    mean_wind_mw / nullif(wind_mw, 0) as wind_factor,
    mean_solar_mw / nullif(solar_mw, 0) as solar_factor,
    (mean_wind_mw + mean_solar_mw) / both_mw as capacity_factor,
    round(capacity_factor, 9) < 0.1 as is_low
from latest_actuals
join zone_capacity using (zone)
where actual_wind_mw + actual_solar_mw is not null and both_mw > 0
group by zone, hour_start, wind_mw, solar_mw, both_mw
